"""Text templates for detecting common licences: their names, standard notices and operative terms."""

# Identifier for files that reserve all rights and name no licence.
RIGHTS_RESERVED = "LicenseRef-Proprietary"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.
"""
_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.
"""


def _gnu_templates(family: str, abbreviation: str, version: str) -> tuple[str, ...]:
    name = f"GNU {family} Public License"
    notice = _GNU.format(name=name, version=version)
    return (
        notice,
        f"{name}, version {version}",
        f"Licensed under the {abbreviation}v{version}",
    )


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0",
        f"Licensed under a Creative Commons {name} 4.0 International License",
    )


_TEMPLATES_BY_LICENSE = {
    "MIT": (
        _MIT,
        "MIT License",
        "Licensed under the MIT License",
        "Released under the MIT License",
    ),
    "ISC": (_ISC, "ISC License", "Licensed under the ISC License"),
    "BSD-2-Clause": (_BSD.format(clause=""), "Licensed under the BSD 2-Clause License"),
    "BSD-3-Clause": (
        _BSD.format(clause=_NO_ENDORSEMENT),
        "Licensed under the BSD 3-Clause License",
    ),
    "Apache-2.0": (
        _APACHE,
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    "GPL-2.0": _gnu_templates("General", "GPL", "2"),
    "GPL-3.0": _gnu_templates("General", "GPL", "3"),
    "LGPL-2.1": _gnu_templates("Lesser General", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "LGPL", "3"),
    "AGPL-3.0": _gnu_templates("Affero General", "AGPL", "3"),
    "MPL-2.0": (_MOZILLA, "Mozilla Public License Version 2.0"),
    "Unlicense": (_UNLICENSE,),
    "CC0-1.0": (
        "Dedicated to the public domain under Creative Commons CC0 1.0 Universal",
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    RIGHTS_RESERVED: ("All rights reserved",),
}

# (SPDX identifier, template text) pairs.
TEMPLATES = tuple(
    (spdx_id, template)
    for spdx_id, templates in _TEMPLATES_BY_LICENSE.items()
    for template in (*templates, f"SPDX-License-Identifier: {spdx_id}")
)
