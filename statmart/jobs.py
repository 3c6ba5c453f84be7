"""Runnable jobs over a folder of source tables.

Every function here takes ``(spark, source_dir)``, reads the Parquet tables
it needs from ``source_dir`` (``stat_records.parquet``,
``extract_responses.parquet`` ...) and returns a DataFrame.  Jobs that store
tables or land files work under the session's checkpoint folder and return
a read of what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart import context as CX
from statmart.functions import labels as L
from statmart.functions import periods as P
from statmart.operators import breaks as BR
from statmart.operators import changes as CH
from statmart.operators import classify as CL
from statmart.operators import components as CC
from statmart.operators import dashboard as DB
from statmart.operators import history as HI
from statmart.operators import long_series as LS
from statmart.operators import names as NM
from statmart.operators import reports as R
from statmart.operators import republished as RE
from statmart.operators import revisions as RV
from statmart.operators import sales as SA
from statmart.operators import series as SE
from statmart.operators import sketches as SK
from statmart.operators import stages as S
from statmart.operators import survey_forecast as SF
from statmart.operators import survey_grids as SG
from statmart.operators import totals as T
from statmart.plans import incremental as IR
from statmart.plans import refresh as RF
from statmart.sources import landing as LD
from statmart.sources import recordings as RC
from statmart.sources import responses as RS
from statmart.sources import tables as TB
from statmart.streaming import latest as SL
from statmart.streaming import responses as SR
from statmart.streaming.common import file_stream
from statmart.sources.tables import read_source

#: Files that a stream takes into one micro-batch.
FILES_PER_BATCH = 64


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "stat_records")


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.build_monthly(_records(spark, source_dir))


def _distinct(spark: SparkSession, source_dir: str, col: str) -> DataFrame:
    return _records(spark, source_dir).select(col).distinct()


# -- the four stages -------------------------------------------------------

def build_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one over all raw records: monthly rows with YYYY-MM-01 dates."""
    return _monthly(spark, source_dir)


def build_classified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage two: division code, name and section of each monthly row."""
    return S.build_classified(_monthly(spark, source_dir))


def build_section_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage three: section letters and names from header labels."""
    return S.build_section_dim(_monthly(spark, source_dir))


def build_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage four: classified rows with section names, ordered."""
    monthly = _monthly(spark, source_dir)
    return S.build_mart(S.build_classified(monthly), S.build_section_dim(monthly))


def single_plan_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart from raw records in one lazy plan that stores nothing."""
    return S.single_plan_mart(_records(spark, source_dir))


def select_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six role columns of every raw record."""
    return S.select_roles(_records(spark, source_dir))


def distinct_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (publisher code, label) pairs."""
    return S.distinct_pairs(_records(spark, source_dir))


# -- sorts -----------------------------------------------------------------

def sort_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.sort_monthly(_monthly(spark, source_dir))


def sort_by_division_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.sort_by_division_name(S.build_classified(_monthly(spark, source_dir)))


def sort_by_division(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.sort_by_division(S.build_classified(_monthly(spark, source_dir)))


def sort_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    monthly = _monthly(spark, source_dir)
    return S.sort_mart(S.build_mart(S.build_classified(monthly), S.build_section_dim(monthly), sort=False))


# -- period label functions, one row per distinct period --------------------

def keep_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    p = F.col("period")
    return _distinct(spark, source_dir, "period").select(p, F.coalesce(P.is_monthly(p), F.lit(False)).alias("kept"))


def strip_provisional(spark: SparkSession, source_dir: str) -> DataFrame:
    p = F.col("period")
    return _distinct(spark, source_dir, "period").where(p.isNotNull()).select(p, P.strip_provisional(p).alias("result"))


def pad_month(spark: SparkSession, source_dir: str) -> DataFrame:
    p = F.col("period")
    return _distinct(spark, source_dir, "period").where(p.isNotNull()).select(p, P.pad_month(p).alias("result"))


def month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    p = F.col("period")
    return _distinct(spark, source_dir, "period").where(p.isNotNull()).select(p, P.month_start(p).alias("result"))


def period_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    p = F.col("period")
    text = P.period_date_text(p)
    return (
        _distinct(spark, source_dir, "period")
        .where(P.is_monthly(p))
        .select(p, text.alias("date_text"), P.date_text_to_date(text).alias("month"))
    )


# -- industry label functions, one row per distinct label -------------------

def _label_map(spark: SparkSession, source_dir: str, name: str, expr) -> DataFrame:
    ind = F.col("industry")
    return _distinct(spark, source_dir, "industry").select(ind, expr(ind).alias(name))


def leading_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "code", L.leading_code)


def remap_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "code", lambda c: L.remap_code(L.leading_code(c)))


def division_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "middle_category", L.division_code)


def division_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "middle_category_name", L.division_name)


def first_character(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "first", L.first_character)


def normalize_nfkc(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "normalized", L.normalize_nfkc)


def section_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "name", L.section_name)


def section_of(spark: SparkSession, source_dir: str) -> DataFrame:
    code = L.division_code("industry").alias("middle_category")
    codes = _distinct(spark, source_dir, "industry").select(code).where(F.col("middle_category").isNotNull()).distinct()
    return codes.select("middle_category", L.section_of("middle_category").alias("large_category"))


def drop_subitems(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "kept", L.kept_after_subitems)


def keep_divisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "kept", L.kept_as_division)


def keep_uncoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return _label_map(spark, source_dir, "kept", lambda c: L.leading_code(c).isNull())


def drop_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from statmart.functions.taxonomy import OTHER, TOTALS

    return _label_map(spark, source_dir, "kept", lambda c: c.isNotNull() & ~c.isin(list(TOTALS) + [OTHER]))


# -- revisions, totals and checks -------------------------------------------



def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return RV.latest_revision_monthly(_records(spark, source_dir))


def latest_revision_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest landed revision of every series month."""
    return _latest(spark, source_dir)


def dedupe_raw_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw rows with their number of copies."""
    return RV.dedupe_raw_records(_records(spark, source_dir))


def section_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.section_monthly_totals(_latest(spark, source_dir))


def service_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.service_monthly_totals(_latest(spark, source_dir))


def total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.total_reconciliation(_latest(spark, source_dir))


def subitem_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.subitem_consistency(_latest(spark, source_dir))


def area_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.area_consistency(_latest(spark, source_dir))


def division_share_of_section(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.division_share_of_section(_latest(spark, source_dir))


# -- series analytics --------------------------------------------------------

def missing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return SE.missing_months(_latest(spark, source_dir))


def year_over_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return SE.year_over_year_growth(_latest(spark, source_dir))


def seasonal_adjustment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonally adjusted monthly series of every division and section.

    Division series sum the latest values of a division code's labels;
    section series are the section monthly totals.
    """
    latest = _latest(spark, source_dir)
    key = ["stats_id", "tab_code", "area_code", "unit", "level", "code"]
    divisions = (
        T.classified_latest(latest).where(F.col("middle_category").isNotNull())
        .groupBy("stats_id", "tab_code", "area_code", "unit", "middle_category", "date")
        .agg(F.sum("value").alias("value"))
        .select("stats_id", "tab_code", "area_code", "unit", F.lit("division").alias("level"),
                F.col("middle_category").cast("string").alias("code"), "date", "value")
    )
    sections = T.section_monthly_totals(latest).select(
        "stats_id", "tab_code", "area_code", "unit", F.lit("section").alias("level"),
        F.col("large_category").alias("code"), "date", F.col("value_sum").alias("value"),
    )
    series = RV.with_valid_month(divisions.unionByName(sections))
    return SE.seasonal_adjustment(series, key)


def forecast_next_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return SE.forecast_next_month(_latest(spark, source_dir))


def approx_distinct_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_distinct_series(_records(spark, source_dir))


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return SK.approx_value_quantiles(_latest(spark, source_dir))


# -- reports ---------------------------------------------------------------------

def label_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.label_catalog(_records(spark, source_dir))


def unmapped_divisions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    records = _records(spark, source_dir)
    return R.unmapped_divisions_report(records, S.build_classified(S.build_monthly(records)))


def spurious_headers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.spurious_headers_report(_monthly(spark, source_dir))


def section_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.section_name_conflicts(S.build_section_dim(_monthly(spark, source_dir)))


def period_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.period_parse_failures(_records(spark, source_dir))


def code_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.code_hierarchy_rollup(_records(spark, source_dir))


def attach_section_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified rows per section key and attached name (join fan-out)."""
    monthly = _monthly(spark, source_dir)
    return R.section_fan_out(S.build_classified(monthly), S.build_section_dim(monthly))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.late_arrivals_report(_records(spark, source_dir))


def request_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.request_coverage(read_source(spark, source_dir, "extract_requests"), _records(spark, source_dir))


def table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.table_freshness(read_source(spark, source_dir, "stats_tables"), _records(spark, source_dir))


def label_variant_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return CC.label_variant_groups(_records(spark, source_dir))


def classify_new_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return CL.classify_new_labels(read_source(spark, source_dir, "label_reviews"), _records(spark, source_dir))


# -- API answers -------------------------------------------------------------------



def _responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "extract_responses")


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "extract_requests")


def read_landed_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw extract rows parsed from every landed API answer."""
    return RS.parse_landed(RS.landed_answers(_responses(spark, source_dir)))


def validate_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation of every API answer; bad answers are written to a
    quarantine folder with their reason."""
    validated = RS.validate_answers(_responses(spark, source_dir))
    work = CX.new_work_dir(spark, "validate")
    stored = f"{work}/validated"
    validated.write.parquet(stored)
    result = spark.read.parquet(stored)
    RS.write_quarantine(result, f"{work}/quarantine")
    return result.select("response_id", "request_id", "ok", "reason", "data_lines", "bad_lines")


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of landed answers that cannot be loaded cleanly, written
    to a quarantine folder and returned."""
    bad = RS.quarantine_lines(RS.landed_answers(_responses(spark, source_dir)))
    folder = f"{CX.new_work_dir(spark, 'quarantine')}/lines"
    bad.write.parquet(folder)
    return spark.read.parquet(folder)


def read_stats_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's recorded answer: status, usability and body."""
    return RS.read_stats_api(_requests(spark, source_dir), _responses(spark, source_dir))


def extract_and_land(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every usable answer as one CSV file per request and report each
    request's outcome."""
    work = CX.new_work_dir(spark, "landing")
    report = RS.extract_and_land(_requests(spark, source_dir), _responses(spark, source_dir), f"{work}/files")
    report.write.parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report").select("request_id", "status", "landed", "data_lines")


def fetch_and_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ask for every request, with recorded answers in place of the live API;
    land good answers and quarantine the others."""
    work = CX.new_work_dir(spark, "fetch")
    api = RC.store_recordings(read_source(spark, source_dir, "recorded_answers"), f"{work}/recordings")
    return IR.fetch_and_validate(_requests(spark, source_dir), api, f"{work}/landing", work).drop("body")


#: Sales in the whole country, as the API codes and names them.
SALES, WHOLE_COUNTRY = ("001", "売上高"), ("00000", "全国")


def stats_api_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """National sales from the API, with recorded answers in its place; only
    requests that can hold them are sent."""
    work = CX.new_work_dir(spark, "query_api")
    api = RC.store_recordings(read_source(spark, source_dir, "recorded_answers"), f"{work}/recordings")
    return IR.query_api(_requests(spark, source_dir), api, work, SALES, WHOLE_COUNTRY)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ask only for tables updated since they last landed, and merge the good
    answers into the stored mart."""
    work = CX.new_work_dir(spark, "incremental")
    api = RC.store_recordings(read_source(spark, source_dir, "recorded_answers"), f"{work}/recordings")
    records = _records(spark, source_dir)
    due = IR.due_requests(_requests(spark, source_dir), read_source(spark, source_dir, "stats_tables"), records)
    answers = IR.fetch_and_validate(due, api, f"{work}/landing", work)
    IR.merge_records(records, f"{work}/mart")
    return IR.merge_answers(due, answers, f"{work}/mart")


def retry_failed_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return RS.retry_failed_requests(_requests(spark, source_dir), _responses(spark, source_dir))


def response_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return RS.response_error_summary(_responses(spark, source_dir))


def refresh_from_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse landed answers and run the daily refresh over them."""
    db = CX.new_database(spark, "from_answers")
    return RF.refresh_from_responses(spark, _responses(spark, source_dir), db, CX.new_work_dir(spark, "answers"))


# -- stored tables and refresh jobs ---------------------------------------------

def _table(spark: SparkSession, purpose: str, name: str) -> str:
    return f"`{CX.new_database(spark, purpose)}`.`{name}`"


def load_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw records twice with overwrite; the table holds them once."""
    t = _table(spark, "load_overwrite", "raw")
    TB.load_overwrite(spark, _records(spark, source_dir), t)
    TB.load_overwrite(spark, _records(spark, source_dir), t)
    return TB.read_table(spark, t)


def load_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw records twice by appending; the table holds them twice."""
    t = _table(spark, "load_append", "raw")
    TB.load_append(spark, _records(spark, source_dir), t)
    TB.load_append(spark, _records(spark, source_dir), t)
    return TB.read_table(spark, t)


def table_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _table(spark, "row_count", "raw")
    TB.load_overwrite(spark, _records(spark, source_dir), t)
    return TB.table_row_count(spark, t)


def read_table(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _table(spark, "read_table", "raw")
    TB.replace_table(_records(spark, source_dir), t)
    return TB.read_table(spark, t)


def replace_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw records, then replace the table by its monthly rows."""
    t = _table(spark, "replace_table", "staged")
    TB.replace_table(_records(spark, source_dir), t)
    TB.replace_table(S.build_monthly(spark.table(t)), t)
    return TB.read_table(spark, t)


def daily_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily full refresh over all raw records; returns the stored mart."""
    return RF.daily_full_refresh(spark, _records(spark, source_dir), CX.new_database(spark, "daily"))


def drop_staging_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which refresh tables exist after a refresh dropped its staging table."""
    db = CX.new_database(spark, "drop_staging")
    RF.daily_full_refresh(spark, _records(spark, source_dir), db)
    return RF.tables_present(spark, db)


def on_demand_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    db = CX.new_database(spark, "on_demand")
    TB.load_append(spark, _records(spark, source_dir), f"`{db}`.`raw`")
    return RF.on_demand_monthly(spark, f"`{db}`.`raw`", f"`{db}`.`monthly`")


def load_append_and_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the raw records to a new raw table and report its row count."""
    return RF.load_append_and_count(spark, _records(spark, source_dir), _table(spark, "append_count", "raw"))


def refresh_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop the refresh after each of its steps in turn, restarting every
    time, and return the mart of the run that completes."""
    db = CX.new_database(spark, "restart")
    records = _records(spark, source_dir)
    for stop_at in RF.STEPS:
        def stop(step: str, stop_at=stop_at) -> None:
            if step == stop_at:
                raise InterruptedError(f"stopped after {step}")

        try:
            RF.daily_full_refresh(spark, records, db, on_step=stop, run=db)
        except InterruptedError:
            pass
    return RF.daily_full_refresh(spark, records, db, run=db)


def mart_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart of every statistical table, stored partitioned by table."""
    path = f"{CX.new_work_dir(spark, 'mart_by_table')}/mart"
    RF.store_mart_by_table(RF.mart_all_tables(_records(spark, source_dir)), path)
    # Partition values are read back as text: table ids such as 0004100017
    # must not turn into numbers.
    from statmart.functions.taxonomy import MART_DDL

    return spark.read.schema(f"{MART_DDL}, stats_id string").parquet(path).select("stats_id", *S.MART_COLUMNS)


def mart_changes_between_refreshes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a refresh added, removed and changed in each stored mart."""
    return CH.mart_changes(read_source(spark, source_dir, "mart_versions"))


def mart_upsert_by_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each landing day's rows into a keyed mart store."""
    path = f"{CX.new_work_dir(spark, 'mart_upsert')}/store"
    return RF.mart_upsert_by_landing(_records(spark, source_dir), path)


def compact_mart_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the records of each landing year in turn, compact the store and
    list its superseded files in a table beside it; returns the store's rows."""
    work = CX.new_work_dir(spark, "mart_compact")
    records, year = _records(spark, source_dir), F.year("landed_at")
    for row in records.select(year.alias("year")).distinct().orderBy("year").collect():
        # Years are told apart first, so that every label is classified once.
        RF.merge_landing_batch(RF.landing_batches(records.where(year == row.year)), f"{work}/store")
    RF.compact_mart_store(records, f"{work}/store").write.parquet(f"{work}/superseded")
    return RF.read_mart_store(RF.landing_batches(records), f"{work}/store")


# -- streams -----------------------------------------------------------------------

def stream_responses_to_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    work = CX.new_work_dir(spark, "stream_answers")
    stream = file_stream(spark, f"{source_dir.rstrip('/')}/extract_responses.parquet", FILES_PER_BATCH)
    return SR.stream_responses_to_raw(stream, f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint")


def stream_latest_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    work = CX.new_work_dir(spark, "stream_latest")
    stream = file_stream(spark, f"{source_dir.rstrip('/')}/stat_records.parquet", FILES_PER_BATCH)
    return SL.stream_latest_monthly(stream, f"{work}/store", f"{work}/checkpoint")


def stream_section_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    work = CX.new_work_dir(spark, "stream_totals")
    stream = file_stream(spark, f"{source_dir.rstrip('/')}/stat_records.parquet", FILES_PER_BATCH)
    return SL.stream_section_totals(stream, f"{work}/totals", f"{work}/checkpoint")


# -- further analyses of revisions and divisions ------------------------------------

def provisional_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provisional figures next to the final figures that replaced them."""
    return RV.provisional_revisions(_records(spark, source_dir))


def division_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest values summed per two-digit division, table, item, area and month."""
    return T.division_monthly_totals(_latest(spark, source_dir))


def series_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series values at least 100 times their series' median (unit slips)."""
    return SE.series_outliers(_latest(spark, source_dir))


def drop_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw records, drop the table, then drop it again with
    if-exists; report whether it exists after each step."""
    t = _table(spark, "drop_table", "raw")
    TB.replace_table(_records(spark, source_dir), t)
    steps = [("stored", TB.table_exists(spark, t))]
    TB.drop_table(spark, t)
    steps.append(("dropped", TB.table_exists(spark, t)))
    TB.drop_table(spark, t, if_exists=True)
    steps.append(("dropped_if_exists", TB.table_exists(spark, t)))
    return spark.createDataFrame(steps, "step string, present boolean")


def landing_lag_by_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers per request and the delay to its first usable answer."""
    return RS.landing_lag_by_request(_requests(spark, source_dir), _responses(spark, source_dir))


def series_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series months whose change is at least five times the usual change."""
    return SE.series_level_shifts(_latest(spark, source_dir))


def mart_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value the mart has held and when it was current, as a stored table."""
    t = _table(spark, "history", "mart_history")
    TB.replace_table(HI.value_history(RF.landing_batches(_records(spark, source_dir))), t)
    return TB.read_table(spark, t)


def revision_window_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days after first publication each table's figures settle."""
    return HI.revision_windows(read_source(spark, source_dir, "value_publications"))


def growth_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each industry's contribution to the yearly growth of total sales."""
    return SA.growth_contributions(_latest(spark, source_dir))


def period_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published quarterly and yearly sales against the sum of their months."""
    return SA.period_total_check(_records(spark, source_dir))


# -- surveys -----------------------------------------------------------------------


def _figures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "survey_figures")


def impute_suppressed_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimates of the figures that surveys blanked."""
    return SG.impute_suppressed_cells(_figures(spark, source_dir))


def locate_wrong_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which figures explain the failed checks of each survey month."""
    return SG.locate_wrong_figures(_figures(spark, source_dir))


def series_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which survey series change their level or trend for good."""
    return BR.series_breaks(_figures(spark, source_dir))


def match_misspelt_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest official industry name of every name that respondents typed."""
    return NM.match_misspelt_names(read_source(spark, source_dir, "industry_names"))


def reconciled_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's sales by area and industry, adding up to the totals."""
    return SF.reconciled_forecast(_figures(spark, source_dir))


def same_series_across_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series that were published again in another survey."""
    return RE.same_series(_figures(spark, source_dir))


def sketches_by_landing_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct series and median value for ranges of landing days, from stored
    daily summaries; summaries of a table's days never change one another."""
    path = f"{CX.new_work_dir(spark, 'sketches')}/daily"
    SK.daily_summaries(_records(spark, source_dir)).write.parquet(path)
    return SK.sketches_of_ranges(spark.read.parquet(path))


def linked_long_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each survey and those it continues as one series at the newest level."""
    CX.checkpoint_root(spark)
    return LS.linked_long_series(read_source(spark, source_dir, "surveys"), _figures(spark, source_dir))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by industry level and period, stored as a table for a dashboard."""
    t = _table(spark, "dashboard", "sales")
    TB.replace_table(DB.dashboard_cube(_latest(spark, source_dir)), t)
    return TB.read_table(spark, t)
