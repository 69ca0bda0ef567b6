"""Landed tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "figi_primary_key"

SPONSORS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("figi_id", T.StringType()),
        T.StructField("figi_source_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("security_type", T.StringType()),
        T.StructField("market_sector", T.StringType()),
        T.StructField("figi_composite", T.StringType()),
        T.StructField("share_class", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("nct_source_name", T.StringType()),
        T.StructField("linkedin_source_name", T.StringType()),
    ]
)
SPONSOR_COLUMNS = [f.name for f in SPONSORS_SCHEMA.fields]

JOB_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("linkedin_source_name", T.StringType()),
        T.StructField("num_jobs", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
JOB_COUNT_COLUMNS = [f.name for f in JOB_COUNTS_SCHEMA.fields]

SECURITY_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("lookup_key", T.StringType()),
        T.StructField("security_type", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

JOB_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("linkedin_source_name", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# The registry's study table, columns in declared order.  The two columns
# declared as integers upstream (nlm_download_date_description,
# limitations_and_caveats) hold text and are kept as strings.
STUDY_COLUMNS = (
    ("nct_id", "string"),
    ("nlm_download_date_description", "string"),
    ("study_first_submitted_date", "date"),
    ("results_first_submitted_date", "date"),
    ("disposition_first_submitted_date", "date"),
    ("last_update_submitted_date", "date"),
    ("study_first_submitted_qc_date", "date"),
    ("study_first_posted_date", "date"),
    ("study_first_posted_date_type", "string"),
    ("results_first_submitted_qc_date", "date"),
    ("results_first_posted_date", "date"),
    ("results_first_posted_date_type", "string"),
    ("disposition_first_submitted_qc_date", "date"),
    ("disposition_first_posted_date", "date"),
    ("disposition_first_posted_date_type", "string"),
    ("last_update_submitted_qc_date", "date"),
    ("last_update_posted_date", "date"),
    ("last_update_posted_date_type", "string"),
    ("start_month_year", "string"),
    ("start_date_type", "string"),
    ("start_date", "date"),
    ("verification_month_year", "string"),
    ("verification_date", "date"),
    ("completion_month_year", "string"),
    ("completion_date_type", "string"),
    ("completion_date", "date"),
    ("primary_completion_month_year", "string"),
    ("primary_completion_date_type", "string"),
    ("primary_completion_date", "date"),
    ("target_duration", "string"),
    ("study_type", "string"),
    ("acronym", "string"),
    ("baseline_population", "string"),
    ("brief_title", "string"),
    ("official_title", "string"),
    ("overall_status", "string"),
    ("last_known_status", "string"),
    ("phase", "string"),
    ("enrollment", "double"),
    ("enrollment_type", "string"),
    ("source", "string"),
    ("limitations_and_caveats", "string"),
    ("number_of_arms", "double"),
    ("number_of_groups", "double"),
    ("why_stopped", "string"),
    ("has_expanded_access", "boolean"),
    ("expanded_access_type_individual", "boolean"),
    ("expanded_access_type_intermediate", "boolean"),
    ("expanded_access_type_treatment", "boolean"),
    ("has_dmc", "boolean"),
    ("is_fda_regulated_drug", "boolean"),
    ("is_fda_regulated_device", "boolean"),
    ("is_unapproved_device", "boolean"),
    ("is_ppsd", "boolean"),
    ("is_us_export", "boolean"),
    ("biospec_retention", "string"),
    ("biospec_description", "string"),
    ("ipd_time_frame", "string"),
    ("ipd_access_criteria", "string"),
    ("ipd_url", "string"),
    ("plan_to_share_ipd", "string"),
    ("plan_to_share_ipd_description", "string"),
    ("created_at", "timestamp"),
    ("updated_at", "timestamp"),
    ("source_class", "string"),
    ("delayed_posting", "string"),
    ("expanded_access_nctid", "string"),
    ("expanded_access_status_for_nctid", "string"),
    ("fdaaa801_violation", "boolean"),
    ("baseline_type_units_analyzed", "string"),
)
_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}
STUDIES_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in STUDY_COLUMNS])

TABLE_SCHEMAS = {
    "studies": STUDIES_SCHEMA,
    "sponsors": SPONSORS_SCHEMA,
    "job_counts": JOB_COUNTS_SCHEMA,
    "security_responses": SECURITY_RESPONSES_SCHEMA,
    "job_pages": JOB_PAGES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: one Parquet file or directory per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to a declared table: columns in declared order, cast, absent ones NULL.

    Appends match columns by name and may be partial (a new sponsor carries 3
    of 13 columns); extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
