"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors of word
unigrams and bigrams, using only built-in Spark expressions. Texts are read once, only their notices are
shuffled, and each distinct notice is scored once, even if it appears in a third of all files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    first,
    get,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from tablecook.frames import create_report_df
from tablecook.llm.columns import let, sanitize_text
from tablecook.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tablecook.operators.keys import (
    KEY_ROW_COUNT,
    count_rows_per_key,
    skew_aware_left_join,
)
from tablecook.workspace import ScratchSpace, Workspace

MIN_COSINE = 0.5
_LICENSE_FILE = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying|copyright)(?:[._-](?!(?:py|js|ts|go|rs|c|h|java)\z)[^/]*)?\z"
# Candidate notices are single lines containing one of these keywords, and runs of such lines with short gaps.
_KEYWORD_PATTERN = r"(?:licen[cs]|copyright|rights reserved|public domain|creative commons|permission|redistribut|warrant)"
_KEYWORD_LINE_PATTERN = rf"(?imd)^.*{_KEYWORD_PATTERN}.*(?:\n\W*+version\b.*)?"
_KEYWORD_PASSAGE_PATTERN = (
    rf"(?imd)^.*{_KEYWORD_PATTERN}.*(?:(?:\n.*+){{0,4}}?\n.*{_KEYWORD_PATTERN}.*+)*+"
)


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract candidate licence passages from anywhere in a text. For licence files, also include the full text."""
    passages = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (_KEYWORD_LINE_PATTERN, _KEYWORD_PASSAGE_PATTERN)
    )
    full_text = array_compact(array(when(is_license_file, text)))
    return when(
        is_license_file | text.rlike(f"(?i){_KEYWORD_PATTERN}"),
        array_distinct(concat(*passages, full_text)),
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``term`` (unigram or bigram) and its log-scaled ``frequency``."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    words = regexp_extract_all(lower("text"), lit(r"[0-9]++(?:\.[0-9]++)*+|\p{L}++"), 0)
    terms = texts.withColumn("term", explode(let(words, append_bigrams))).drop("text")
    return terms.groupBy(terms.columns).agg((1 + log(count("*"))).alias("frequency"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each template ``term`` to its ``idf`` and L2-normalized weights (``uses``)."""
    rows = ((template_id, *template) for template_id, template in enumerate(templates))
    terms = _term_frequencies(
        create_report_df(
            spark, rows, "template INT, license STRING, text STRING"
        ).coalesce(1)
    )
    doc_frequency = count("*").over(Window.partitionBy("term"))
    terms = terms.withColumn("idf", 1 + log((1 + len(templates)) / (1 + doc_frequency)))
    weight = col("frequency") * col("idf")
    terms = terms.withColumn(
        "share",
        weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
    )
    return terms.groupBy("term", "idf").agg(
        collect_list(struct("template", "license", "share")).alias("uses")
    )


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best template ``match`` for each passage ``digest``, or null if it scores below ``min_cosine``.

    Match structs sort by strength of evidence: any licence outranks a bare "all rights reserved", followed by the
    projection of the passage's vector onto the template's.
    """
    unique_passages = count_rows_per_key(
        passages, ["digest"], first("passage").alias("text")
    )
    # Safe to broadcast: the index is as small as the templates, which the caller already holds in memory.
    index = broadcast(_build_template_index(passages.sparkSession, templates))
    weight = col("frequency") * coalesce("idf", lit(1 + math.log(1 + len(templates))))
    terms = (
        _term_frequencies(unique_passages)
        .join(index, "term", "left")
        .withColumn("weight", weight)
    )

    # Add the passage itself as template -1 so the same aggregation computes its squared norm.
    self_posting = (
        "named_struct('template', -1, 'license', string(NULL), 'share', weight)"
    )
    postings = f"inline(array_append(coalesce(uses, array()), {self_posting}))"
    grouped = terms.selectExpr("digest", KEY_ROW_COUNT, "weight", postings).groupBy(
        "digest", KEY_ROW_COUNT, "template", "license"
    )
    dot_products = grouped.agg(expr("round(sum(weight * share), 9) AS dot"))
    best_matches = dot_products.groupBy("digest", KEY_ROW_COUNT).agg(
        expr("max(struct(dot, license)) FILTER (WHERE template >= 0) AS best"),
        expr("sqrt(max(dot) FILTER (WHERE template < 0)) AS norm"),
    )
    cosine = F.round(col("best.dot") / col("norm"), 6).alias("score")
    match = struct(
        (col("best.license") != RIGHTS_RESERVED).alias("grants"),
        "best.dot",
        "best.license",
        cosine,
    )
    return best_matches.select(
        "digest", KEY_ROW_COUNT, when(cosine >= min_cosine, match).alias("match")
    )


def _resolve_inherited_licenses(files: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``directory`` with its file count and the ``grant`` of the nearest licence file in or above it."""
    grant = expr(
        "if(is_license_file AND match IS NOT NULL, struct(size(directory) AS depth, match, path), NULL)"
    )
    directories = scratch.keep(
        count_rows_per_key(files, ["directory"], F.max(grant).alias("grant"))
    ).rows
    ancestors = "transform(sequence(0, array_size(directory)), depth -> slice(directory, 1, depth))"
    explode_ancestors = f"explode_outer({ancestors}) AS ancestor"
    exploded = directories.selectExpr("*", explode_ancestors)
    grants = count_rows_per_key(
        exploded,
        ["ancestor"],
        expr("max(grant) FILTER (WHERE ancestor = directory) AS grant"),
    )
    joined = skew_aware_left_join(
        exploded.select("directory", col(KEY_ROW_COUNT).alias("files"), "ancestor"),
        grants,
        ["ancestor"],
    )
    return joined.groupBy("directory").agg(
        F.max("grant").alias("grant"), F.max("files").alias(KEY_ROW_COUNT)
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the ``license``, cosine ``score``, ``origin`` and ``licensed_by`` path for each ``doc_id`` and ``path``.

    The origin is ``license_file`` or ``notice`` if the file's own ``text`` matches, ``inherited`` if the match comes
    from the nearest licence file in or above its directory, and otherwise ``none``, with nulls. The match with the
    strongest evidence wins, and ties go to the name that sorts last. Null or empty texts have no notice, and files
    with a null path inherit nothing. Rows with the same id and path count as one file. Other columns are ignored.

    :param templates: (licence name, template text) pairs.
    """
    spark = files.sparkSession
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False)).alias(
        "is_license_file"
    )
    directory = regexp_extract_all("path", lit(r"(?<![^/])([^/]++)/"), 1).alias(
        "directory"
    )
    extracted = files.select(
        "doc_id",
        "path",
        explode_outer(_extract_passages(sanitize_text(), is_license_file)).alias(
            "passage"
        ),
    )
    with ScratchSpace(spark) as scratch:
        passages = scratch.keep(
            extracted.withColumn("digest", unhex(sha2("passage", 256)))
        ).rows
        notices = passages.where("digest IS NOT NULL")
        without_notice = passages.where("digest IS NULL")
        matches = scratch.keep(_match_templates(notices, templates, min_cosine)).rows
        matched = skew_aware_left_join(
            notices.drop("passage"), matches, ["digest"]
        ).unionByName(without_notice, allowMissingColumns=True)
        matched = matched.groupBy("doc_id", "path").agg(F.max("match").alias("match"))
        matched = scratch.keep(matched.select("*", is_license_file, directory)).rows

        resolved = skew_aware_left_join(
            matched,
            scratch.keep(_resolve_inherited_licenses(matched, scratch)).rows,
            ["directory"],
        )
        result = resolved.selectExpr(
            "doc_id",
            "path",
            "coalesce(match, grant.match).license AS license",
            "coalesce(match, grant.match).score AS score",
            """CASE WHEN match IS NOT NULL THEN if(is_license_file, 'license_file', 'notice')
                    WHEN grant IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
            "if(match IS NOT NULL, path, grant.path) AS licensed_by",
        )
        return Workspace(spark).keep(result).rows
