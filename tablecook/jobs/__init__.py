"""Idempotent batch jobs. Each can be interrupted at any point and rerun without losing or duplicating rows."""
