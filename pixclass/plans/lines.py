"""Jobs over landed CSV lines: parsing, keys, de-duplication, ingest and quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pixclass.session import fresh_dir, next_version, written
from pixclass.sources import lines as L
from pixclass.sources.tables import pixel_lines

log = logging.getLogger(__name__)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of every distinct landed line."""
    return L.split_line_fields(pixel_lines(spark, data_dir))


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 of every distinct line as a number minus 3."""
    return L.decode_label(pixel_lines(spark, data_dir))


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The at most 16 feature fields of every distinct line, parsed."""
    return L.extract_features(pixel_lines(spark, data_dir))


def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample per delivered line that parses; reports how many were left out."""
    samples, left_out = L.read_labeled_csv(pixel_lines(spark, data_dir))
    log.warning("read_labeled_csv: %d delivered lines left out", left_out.count())
    return samples


def assign_line_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable text-derived sample keys for every distinct delivered line."""
    return L.assign_line_row_ids(pixel_lines(spark, data_dir))


def dedupe_landing_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One row per file position with first arrival and copy count; written and read back."""
    table = L.first_copies(pixel_lines(spark, data_dir))
    path = out_dir or fresh_dir(spark, "landing_lines")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write the samples and quarantine tables from landed lines; return both read back.

    Every call ingests all lines that have landed and writes both tables as new
    versions below ``out_dir``, so lines landed since the last call are included
    and a call that was stopped while writing does no harm; nothing is deleted.
    The lines are parsed once, and both tables come from the stored outcome.
    """
    judged = L.with_parsed(L.first_copies(pixel_lines(spark, data_dir)))
    good, bad = L.split_judged(written(judged, "judged-lines"))
    base = out_dir or fresh_dir(spark, "ingest_pixel_csv")
    tables = []
    for frame, name in ((good, "samples"), (bad, "quarantine")):
        path = next_version(spark, f"{base}/{name}")
        frame.write.mode("errorifexists").parquet(path)
        tables.append(spark.read.parquet(path))
    return tables[0], tables[1]


def ingest_pixel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated samples from landed lines (bad lines go to the quarantine table)."""
    samples, _ = ingest_tables(spark, data_dir)
    return samples


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line that does not parse, once per file position, with a reason."""
    _, bad = L.ingest(pixel_lines(spark, data_dir))
    path = fresh_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, good, bad, copies and arrival span; written and read back."""
    report = L.file_ingest_report(pixel_lines(spark, data_dir))
    path = fresh_dir(spark, "file_ingest_report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# SQL (DuckDB) stating the same results over the tables registered as views.
# A field is trimmed of characters up to U+0020, checked against the number
# grammar and cast after dropping a float/double suffix.


def _number_sql(field: str) -> str:
    trimmed = f"regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    grammar = "[+-]?(NaN|Infinity|(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))"
    return (
        f"(CASE WHEN regexp_full_match({trimmed}, '{grammar}') "
        f"THEN TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE) END)"
    )


FIELDS_SQL = (
    "(CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)"
)
LABEL_SQL = f"(CASE WHEN len(fields) > 0 THEN {_number_sql('fields[1]')} - 3 END)"
FEATURES_SQL = (
    "(CASE WHEN len(fields) > 0 AND NOT list_bool_or("
    f"list_transform(fields[2:17], lambda f: {_number_sql('f')} IS NULL) || [false]) "
    f"THEN list_transform(fields[2:17], lambda f: {_number_sql('f')}) END)"
)

DISTINCT_LINES_SQL = (
    "distinct_lines AS (SELECT line_id, any_value(line) AS line FROM pixel_lines GROUP BY line_id), "
    f"fielded AS (SELECT line_id, line, {FIELDS_SQL} AS fields FROM distinct_lines), "
    f"parsed AS (SELECT line_id, line, fields, {LABEL_SQL} AS label, {FEATURES_SQL} AS features "
    "FROM fielded)"
)

FIRST_COPIES_SQL = (
    "ranked_copies AS (SELECT *, row_number() OVER (PARTITION BY src_file, line_no "
    "ORDER BY arrived_at, line_id) AS k, "
    "count(DISTINCT line_id) OVER (PARTITION BY src_file, line_no) AS copies, "
    "min(arrived_at) OVER (PARTITION BY src_file, line_no) AS first_arrived_at, "
    "max(arrived_at) OVER (PARTITION BY src_file, line_no) AS last_arrived_at FROM pixel_lines), "
    "positions AS (SELECT src_file, line_no, line_id AS first_line_id, first_arrived_at, "
    "last_arrived_at, copies::BIGINT AS copies, line FROM ranked_copies WHERE k = 1), "
    f"position_fields AS (SELECT *, {FIELDS_SQL} AS fields FROM positions), "
    f"judged AS (SELECT *, {LABEL_SQL} AS label, {FEATURES_SQL} AS features FROM position_fields), "
    "graded AS (SELECT *, (label IS NOT NULL AND features IS NOT NULL) AS good FROM judged)"
)

LINE_FIELDS_SQL = f"WITH {DISTINCT_LINES_SQL} SELECT line_id, fields FROM parsed"
LINE_LABELS_SQL = f"WITH {DISTINCT_LINES_SQL} SELECT line_id, label FROM parsed"
LINE_FEATURES_SQL = f"WITH {DISTINCT_LINES_SQL} SELECT line_id, features FROM parsed"
DELIVERED_SAMPLES_SQL = (
    f"WITH {DISTINCT_LINES_SQL} SELECT line_id, label, features FROM parsed "
    "WHERE label IS NOT NULL AND features IS NOT NULL"
)
LINE_ROW_IDS_SQL = (
    "WITH distinct_lines AS (SELECT line_id, any_value(line) AS line FROM pixel_lines GROUP BY line_id) "
    "SELECT line_id, line, sha256(line) || '-' || "
    "CAST(row_number() OVER (PARTITION BY line ORDER BY line_id) AS VARCHAR) AS row_id "
    "FROM distinct_lines"
)
LANDING_POSITIONS_SQL = (
    f"WITH {FIRST_COPIES_SQL} SELECT src_file, line_no, first_line_id, first_arrived_at, "
    "last_arrived_at, copies, line FROM positions"
)
INGESTED_SAMPLES_SQL = (
    f"WITH {FIRST_COPIES_SQL} SELECT src_file || ':' || CAST(line_no AS VARCHAR) AS row_id, "
    "src_file, line_no, label, features FROM graded WHERE good"
)
FILE_REPORT_SQL = (
    f"WITH {FIRST_COPIES_SQL} SELECT src_file, count(*)::BIGINT AS lines, "
    "count(*) FILTER (WHERE good)::BIGINT AS good, count(*) FILTER (WHERE NOT good)::BIGINT AS bad, "
    "sum(copies)::BIGINT AS copies, min(first_arrived_at) AS first_arrived_at, "
    "max(last_arrived_at) AS last_arrived_at FROM graded GROUP BY src_file"
)
_FIELD_OK = (
    "regexp_full_match(f, '[\\x00-\\x20]*[+-]?(NaN|Infinity|(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
    "([eE][+-]?[0-9]+)?[fFdD]?))[\\x00-\\x20]*')"
)
QUARANTINE_SQL = (
    f"WITH {FIRST_COPIES_SQL}, bad AS (SELECT *, list_position(list_transform(fields[1:17], "
    f"lambda f: NOT {_FIELD_OK}), true) AS pos FROM graded WHERE NOT good) "
    "SELECT src_file, line_no, line, copies, CASE WHEN len(fields) = 0 THEN 'no fields' "
    "WHEN pos = 1 THEN 'label field is not a number: ' || substr(fields[1], 1, 40) "
    "ELSE 'feature field ' || CAST(pos - 1 AS VARCHAR) || ' is not a number: ' || "
    "substr(fields[pos], 1, 40) END AS reason FROM bad"
)
GOOD_LINES_PER_LABEL_SQL = (
    f"WITH {FIRST_COPIES_SQL} SELECT label, count(*)::BIGINT AS rows FROM graded WHERE good GROUP BY label"
)
