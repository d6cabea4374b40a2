"""Loading semicolon-separated marketing-campaign lines into typed columns.

Each line holds 17 tokens.  The split ignores quoting: every ``;`` separates,
and trailing empty tokens are dropped.  Lines that start with the header
``"age"`` are skipped wherever they occur.  Tokens 1 and 12 to 15 are 32-bit
integers written as an optional sign and digits; any other token that starts
with a double quote loses its first and last characters.  A line with fewer
than 17 tokens or a bad integer is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.sources.topics import read_table

CAMPAIGN_TABLE = "bank_lines"

# Column names of the 17 tokens, in order.
CAMPAIGN_COLUMNS = ("age", "job", "marital", "education", "default", "balance", "housing", "loan",
                    "contact", "day", "month", "duration", "campaign", "pdays", "previous",
                    "poutcome", "y")
# 0-based positions of the integer tokens.
INTEGER_TOKENS = (0, 11, 12, 13, 14)
HEADER_START = '"age"'
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def tokens(line: Column) -> Column:
    """Tokens of a line split at every ``;``, trailing empty tokens dropped."""
    return F.split(F.regexp_replace(line, r";+\z", ""), ";", -1)


def _int_token(tok: Column) -> Column:
    return F.when(tok.rlike(SIGNED_DIGITS), tok.try_cast("int"))


def _text_token(tok: Column) -> Column:
    # A quoted token loses its first and last characters, whatever they are.
    return F.when(tok.startswith('"'),
                  F.substr(tok, F.lit(2), F.greatest(F.length(tok) - 2, F.lit(0)))).otherwise(tok)


def _token(tok: Column, i: int) -> Column:
    return F.try_element_at(tok, F.lit(i + 1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``tok`` (the tokens) and ``reason`` (NULL, ``short_line`` or ``bad_integer``).

    Header lines are removed.
    """
    # Tokens are computed in a generator, so the checks and columns below refer
    # to them instead of the optimizer copying the split into each use.
    body = (lines.where(~F.col("value").startswith(HEADER_START))
            .select("*", F.inline(F.array(F.struct(tokens(F.col("value")).alias("tok"))))))
    tok = F.col("tok")
    bad_int = F.lit(False)
    for i in INTEGER_TOKENS:
        bad_int = bad_int | _int_token(_token(tok, i)).isNull()
    reason = (F.when(F.size(tok) < len(CAMPAIGN_COLUMNS), F.lit("short_line"))
              .when(bad_int, F.lit("bad_integer")))
    return body.withColumn("reason", reason)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The typed columns of the lines that passed every check."""
    tok = F.col("tok")
    typed = [(_int_token(_token(tok, i)) if i in INTEGER_TOKENS else _text_token(_token(tok, i))).alias(name)
             for i, name in enumerate(CAMPAIGN_COLUMNS)]
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *typed)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The lines that failed a check, with the reason and the line unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "value")


def delimited_ingest_frame(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted lines as 17 typed columns; with ``strict``, a rejected line fails the job."""
    parsed = parse_lines(lines)
    if strict:
        failure = F.raise_error(F.format_string("line %d of %s is rejected: %s",
                                                F.col("line_no"), F.col("file_name"), F.col("reason")))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), failure))
    return accepted_rows(parsed)


def delimited_rejects_frame(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason."""
    return rejected_rows(parse_lines(lines))


def load_lines(lines: DataFrame, accepted_path: str, rejects_path: str, strict: bool = False) -> None:
    """Writes accepted lines as typed Parquet and rejected lines (with the reason) to two new paths.

    Lines are split and checked once; the parsed rows are kept for the two
    writes and released after.  With ``strict`` a rejected line fails the job
    before anything is written.
    """
    if strict:
        delimited_ingest_frame(lines, strict=True).write.parquet(accepted_path)
        return
    parsed = parse_lines(lines).persist()
    try:
        accepted_rows(parsed).write.parquet(accepted_path)
        rejected_rows(parsed).write.parquet(rejects_path)
    finally:
        parsed.unpersist()


def delimited_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign lines of the landed table as 17 typed columns."""
    return delimited_ingest_frame(read_table(spark, tables_dir, CAMPAIGN_TABLE))


def delimited_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign lines of the landed table that the loader rejects."""
    return delimited_rejects_frame(read_table(spark, tables_dir, CAMPAIGN_TABLE))


# What is known of a contact before the call: all tokens but the call's duration and the answer.
NUMBERS = ("age", "balance", "day", "campaign", "pdays", "previous")
WORDS = ("job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome")


def answered_contacts(lines: DataFrame) -> DataFrame:
    """Accepted lines whose answer is yes or no: ``file_name, line_no, y, label`` and what was known before the call.

    ``line`` is a digest of the whole line, the same for copies.
    """
    tok = F.col("tok")
    token = {name: F.replace(_token(tok, i), F.lit('"'), F.lit("")) for i, name in enumerate(CAMPAIGN_COLUMNS)}
    parsed = parse_lines(lines).where(F.col("reason").isNull())
    return parsed.select(
        "file_name", "line_no", F.xxhash64("value").alias("line"), F.regexp_extract(token["y"], r"\A\s*(.*?)\s*\z", 1).alias("y"),
        *[F.coalesce(F.trim(token[c]).try_cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
        *[token[c].alias(c) for c in WORDS]).where("y in ('yes', 'no')").withColumn("label", F.expr("double(y = 'yes')"))


def response_scores_frame(lines: DataFrame, folds: int = 5) -> DataFrame:
    """Every answered contact with the probability of a yes, by a model that never saw its line.

    Lines are dealt to ``folds`` groups by their text, so copies stay together,
    and each group is scored by a logistic regression learned from the others.
    Where the others hold no line, the score is 0.5.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, StandardScaler
    from pyspark.ml.functions import vector_to_array

    contacts = answered_contacts(lines).withColumn("fold", F.pmod("line", F.lit(folds)).cast("int"))
    # Few customers were called before; whether one was says more than how long ago.
    known = contacts.withColumn("called_before", F.expr("string(previous > 0)")).withColumn("log_balance", F.expr(
        "signum(balance) * ln(1 + abs(balance))")).withColumn("age_group", F.expr("string(int(age / 10))")).withColumn("day_text", F.expr("string(day)"))
    hashed = FeatureHasher(inputCols=[*NUMBERS, "log_balance", *WORDS, "called_before", "age_group", "day_text"], outputCol="hashed",
                           numFeatures=1 << 12).transform(known).select("file_name", "line_no", "y", "label", "fold", "hashed").persist()
    try:
        sizes = {r["fold"]: r["count"] for r in hashed.groupBy("fold").count().collect()}
        scored = []
        for fold in range(folds):
            held = hashed.where(F.col("fold") == fold)
            if sum(sizes.values()) == sizes.get(fold, 0):
                scored.append(held.select("file_name", "line_no", "y", F.lit(0.5).alias("score")))
                continue
            others = hashed.where(F.col("fold") != fold)
            scaler = StandardScaler(inputCol="hashed", outputCol="features", withMean=False).fit(others)
            model = LogisticRegression(regParam=0.01, maxIter=30, standardization=False).fit(scaler.transform(others))
            scored.append(model.transform(scaler.transform(held)).select(
                "file_name", "line_no", "y", vector_to_array("probability")[1].alias("score")))
        result = scored[0]
        for more in scored[1:]:
            result = result.unionByName(more)
        return result
    finally:
        hashed.unpersist()


def campaign_response_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of a yes for every contact of the campaign."""
    return response_scores_frame(read_table(spark, tables_dir, CAMPAIGN_TABLE))
