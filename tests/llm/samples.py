"""Small documents with the cases that real corpora hold rarely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Made up for the tests: blanks, broken words, several scripts, long runs and the names of special tokens.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "  two  spaces ", "don't it's we'll", "ÄÖ ß 漢字 🎉 é", "tab\tand\r\nline\n",
    "x" * 3000, "ab cd " * 9000, "<|endoftext|> and <|startoftext|>", "１２３ ٣٤ 700", " hard space\u0085", "0" * 700,
    "a \n b", "ends with blank ", "\n starts", "I'M 'S", "İstanbul ǅ ſ K", "!!! ??? ...", " ​ ﻿", "a\x00b",
]

# Columns that share their names with what the operators call their own.
CLASHING = ["size", "high", "low", "node", "class_id", "gone_id", "keep_id", "text_sha256", "score", "part", "rank", "row"]


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with these ids and texts, and with extra columns of clashing names."""
    columns = ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, *["?"] * len(CLASHING)) for i, t in rows], f"doc_id long, text string, {columns}")
