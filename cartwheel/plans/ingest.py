"""Jobs over raw delivered log lines: ingest, quarantine, per-file checks, tokens.

Ingest parses each line once and writes the outcome in one pass, partitioned
by ``outcome``: ``<out>/parsed/outcome=accepted`` is the typed activity table
and ``<out>/parsed/outcome=rejected`` the quarantine of bad lines with their
reasons.  Readers of either folder prune the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import split_records
from cartwheel.operators.aggregates import count_by
from cartwheel.operators.topk import top_k
from cartwheel.plans.outputs import report_dir, store
from cartwheel.schemas import SALE_DAY
from cartwheel.sources import tables
from cartwheel.sources.log_lines import TYPED_FIELDS, accepted_rows, parse_log_lines, rejected_lines
from cartwheel.sources.sinks import write_ranked_file

ACCEPTED_COLUMNS = ["source_file", "line_no"] + [n for n, _ in TYPED_FIELDS]
REJECT_COLUMNS = ["source_file", "line_no", "line", "reason"]


@dataclass
class IngestReport:
    accepted_path: str
    quarantine_path: str
    accepted: int
    rejected: int


def write_parsed(parsed: DataFrame, path: str) -> IngestReport:
    """Store accepted rows and rejected lines under ``path`` in one pass."""
    keep_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    out = parsed.select(*ACCEPTED_COLUMNS, keep_line.alias("line"), "reason",
                        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"))
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    counts = {r["outcome"]: r["n"] for r in
              out.sparkSession.read.parquet(path).groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    return IngestReport(f"{path}/outcome=accepted", f"{path}/outcome=rejected",
                        counts.get("accepted", 0), counts.get("rejected", 0))


def ingest_lines(lines: DataFrame, out_dir: str) -> IngestReport:
    """Parse delivered lines, store accepted rows and the quarantine, report the counts."""
    return write_parsed(parse_log_lines(lines), f"{out_dir}/parsed")


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/parsed").where(F.col("outcome") == "accepted").select(*ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/parsed").where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)


def ingest_log_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the delivered log lines into the typed activity table, keeping bad lines aside.

    Returns the stored table; the accepted and rejected counts are logged in
    ``<out>/counts``.
    """
    out = report_dir(spark, "ingest_log_lines", out_dir)
    report = ingest_lines(tables.log_lines(spark, folder), out)
    spark.createDataFrame([(report.accepted, report.rejected)], "accepted long, rejected long") \
        .write.mode("overwrite").json(f"{out}/counts")
    return read_accepted(spark, out)


def log_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: every line that cannot be parsed, with the first reason that applies."""
    return rejected_lines(parse_log_lines(tables.log_lines(spark, folder)))


def log_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines read, accepted, rejected, and header lines among the rejects."""
    parsed = parse_log_lines(tables.log_lines(spark, folder))
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason") == "header").alias("header_lines"))


def raw_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-separated records of each raw line, numbered from 1; blank lines give none."""
    lines = tables.log_lines(spark, folder)
    return lines.select("source_file", "line_no", F.posexplode(split_records(F.col("line"))).alias("pos", "token")) \
        .select("source_file", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token")


def top_items_from_raw_lines(spark: SparkSession, folder: str, day: int = SALE_DAY, k: int = 100,
                             out_dir: str | None = None) -> DataFrame:
    """The sale-day top-k items straight from raw CSV lines.

    Every header line is dropped, not only the first; lines that fail the
    parse rule are skipped, but a line without a user counts.  Writes ``(item_id,count)`` lines in rank order.
    """
    out = report_dir(spark, "top_items_from_raw_lines", out_dir)
    rows = accepted_rows(parse_log_lines(tables.log_lines(spark, folder), required=()))
    rows = rows.where((F.col("time_stamp") == day) & F.col("action_type").isin(1, 2, 3) & F.col("item_id").isNotNull())
    result = store(top_k(count_by(rows, "item_id"), "item_id", k=k), f"{out}/table")
    write_ranked_file(result, f"{out}/lines", "item_id", "count", "rank")
    return result


# The parse rule in SQL, shared by the oracles below.
PARSED_LINES_CTE = r"""
t AS (SELECT source_file, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
      FROM log_lines),
s AS (SELECT *, string_split(txt, ',') AS p FROM t),
f AS (SELECT *, len(p) AS nf,
             nullif(trim(p[1], ' '), '') AS f1, nullif(trim(p[2], ' '), '') AS f2,
             nullif(trim(p[3], ' '), '') AS f3, nullif(trim(p[4], ' '), '') AS f4,
             nullif(trim(p[5], ' '), '') AS f5, nullif(trim(p[6], ' '), '') AS f6,
             nullif(trim(p[7], ' '), '') AS f7
      FROM s),
v AS (SELECT *,
        CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
        CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS cat_id,
        CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS seller_id,
        CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS BIGINT) END AS brand_id,
        CASE WHEN regexp_full_match(f6, '[+-]?[0-9]+') THEN TRY_CAST(f6 AS INTEGER) END AS time_stamp,
        CASE WHEN regexp_full_match(f7, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(f7 AS DOUBLE) = floor(TRY_CAST(f7 AS DOUBLE))
              AND abs(TRY_CAST(f7 AS DOUBLE)) <= 2147483647
             THEN CAST(TRY_CAST(f7 AS DOUBLE) AS INTEGER) END AS action_type
      FROM f),
parsed AS (SELECT source_file, line_no, line,
        CASE WHEN trim(txt, ' ') = '' THEN 'blank'
             WHEN trim(txt, ' ') = 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type' THEN 'header'
             WHEN nf <> 7 THEN 'field_count'
             WHEN f1 IS NULL
               OR (f2 IS NOT NULL AND item_id IS NULL) OR (f3 IS NOT NULL AND cat_id IS NULL)
               OR (f4 IS NOT NULL AND seller_id IS NULL) OR (f5 IS NOT NULL AND brand_id IS NULL)
               OR (f1 IS NOT NULL AND user_id IS NULL)
               OR (f6 IS NOT NULL AND time_stamp IS NULL) OR (f7 IS NOT NULL AND action_type IS NULL)
             THEN 'bad_value' END AS reason,
        user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
      FROM v)"""

# The same rule for counts that need no user.
PARSED_LINES_ANY_USER_CTE = PARSED_LINES_CTE.replace("f1 IS NULL\n               OR ", "")

INGEST_LOG_LINES_SQL = f"""
WITH {PARSED_LINES_CTE.strip()}
SELECT source_file, line_no, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type
FROM parsed WHERE reason IS NULL
"""

LOG_LINE_REJECTS_SQL = f"""
WITH {PARSED_LINES_CTE.strip()}
SELECT source_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
"""

LOG_FILE_SUMMARY_SQL = f"""
WITH {PARSED_LINES_CTE.strip()}
SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE reason = 'header') AS BIGINT) AS header_lines
FROM parsed GROUP BY source_file
"""

TOP_ITEMS_FROM_RAW_LINES_SQL = f"""
WITH {PARSED_LINES_ANY_USER_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY count DESC, item_id) AS INTEGER) AS rank, item_id, count
FROM (SELECT item_id, count(*) AS count FROM parsed
      WHERE reason IS NULL AND time_stamp = 1111 AND action_type IN (1, 2, 3) AND item_id IS NOT NULL
      GROUP BY item_id) c
QUALIFY rank <= 100
"""

RAW_LINE_TOKENS_SQL = r"""
WITH toks AS (
  SELECT source_file, line_no, list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS arr
  FROM log_lines)
SELECT source_file, line_no, CAST(generate_subscripts(arr, 1) AS INTEGER) AS position, unnest(arr) AS token
FROM toks
"""
