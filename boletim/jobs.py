"""One function per query, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the staged tables as Parquet
(``painel.parquet``, ``painel_linhas.parquet``, ``painel_mensagens.parquet``,
``municipios.parquet``, ``estados.parquet``).  Each function reads only the
tables its query needs and returns the result DataFrame without running it,
except jobs whose result is what they wrote, which run their writes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.plans import (
    aggregates, compaction, hierarchy, indicators, loads, publish, quality, reports, reprocess, series, topic, withdrawal,
)
from boletim.sinks.messages import MessageSink, publish_messages, read_messages
from boletim.sinks.tables import catalog_audit as list_saved_tables
from boletim.sinks.tables import storage_audit as audit_storage
from boletim.sources.tables import read_table
from boletim.storage import fresh_database, run_dir

# Database the publish job writes its catalog tables to.
PUBLISH_DATABASE = "covidbr"


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "painel")


def recovered_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest recovered count ever reported (``Casos_Recuperados``)."""
    return indicators.recovered_cases(_panel(spark, source_dir))


def under_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest count of cases under follow-up ever reported (``Em_Acompanhamento``)."""
    return indicators.under_follow_up(_panel(spark, source_dir))


def cumulative_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest cumulative case count ever reported (``Casos_Acumulados``)."""
    return indicators.cumulative_cases(_panel(spark, source_dir))


def new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst single day of new cases of any place (``Casos_Novos``)."""
    return indicators.new_cases(_panel(spark, source_dir))


def incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest cumulative cases per 100,000 people (``Incidencia``, ``decimal(precision,1)``)."""
    return indicators.incidence(_panel(spark, source_dir))


def cumulative_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest cumulative death count ever reported (``Obitos_Acumulados``)."""
    return indicators.cumulative_deaths(_panel(spark, source_dir))


def new_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worst single day of new deaths of any place (``Obitos_Novos``)."""
    return indicators.new_deaths(_panel(spark, source_dir))


def lethality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest percentage of cumulative cases that ended in death (``Letalidade``)."""
    return indicators.lethality(_panel(spark, source_dir))


def mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest cumulative deaths per 100,000 people (``Mortalidade``, ``decimal(precision,1)``)."""
    return indicators.mortality(_panel(spark, source_dir))


def headline_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """All nine peaks in one row, from a single scan and one aggregate."""
    return indicators.headline_indicators(_panel(spark, source_dir))


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine indicators on the last recorded date of a selection of places."""
    return indicators.latest_snapshot(_panel(spark, source_dir))


def panel_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published version of each place-day with the span it was current."""
    return series.panel_revision_history(_panel(spark, source_dir))


def municipal_daily_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine indicators of every current municipal row on every reported date."""
    return indicators.municipal_daily_dashboard(_panel(spark, source_dir))


def latest_snapshot_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each place's own latest report with its indicators (municipal, state and national)."""
    return indicators.latest_snapshot_by_place(_panel(spark, source_dir))


def national_daily_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine indicators of the current national row on every reported date."""
    return indicators.national_daily_dashboard(_panel(spark, source_dir))


def state_daily_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine indicators of every current state row, per state and reported date."""
    return indicators.state_daily_dashboard(_panel(spark, source_dir))


def reporting_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and date, how many register municipalities sent a current report."""
    return aggregates.reporting_completeness(_panel(spark, source_dir), _municipios(spark, source_dir))


def regional_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: highest cumulative cases, highest cumulative deaths, latest report date."""
    return reports.regional_summary(_panel(spark, source_dir))


def state_group_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and grain, the independent maxima of each counter and of the report date."""
    return reports.state_group_max(_panel(spark, source_dir))


def date_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each distinct raw report-date text is read: its day, ISO text and row count."""
    return reports.date_normalization(_panel(spark, source_dir))


def per_row_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidence, lethality and mortality of every panel row, within the dashboard's bounds."""
    return reports.per_row_rates(_panel(spark, source_dir))


def panel_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole panel in total ascending order of region, municipality and date, NULLs first."""
    return reports.panel_sorted(_panel(spark, source_dir))


def panel_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ``n`` distinct panel rows in a unique order, numbered from 1."""
    return reports.panel_preview(_panel(spark, source_dir))


def top_k_incidence_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` distinct municipal reports with the highest incidence, with place and date."""
    return reports.top_k_incidence_places(_panel(spark, source_dir))


def _read(name: str):
    def reader(spark: SparkSession, source_dir: str) -> DataFrame:
        return read_table(spark, source_dir, name)
    return reader


_lines = _read("painel_linhas")
_messages = _read("painel_mensagens")
_municipios = _read("municipios")
_estados = _read("estados")


# ------------------------------------------------------------ current panel and series

def panel_current_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per place and report date: the latest revision, data as a date."""
    return series.panel_current_revision(_panel(spark, source_dir))


def peak_day_per_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's largest new-case count and the earliest day it was reached."""
    return series.peak_day_per_place(_panel(spark, source_dir))


def first_report_per_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's first report, first date with a case and first date with a death."""
    return series.first_report_per_place(_panel(spark, source_dir))


def panel_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipal series completed to one row per day between its first and last report."""
    return series.panel_gap_fill(_panel(spark, source_dir))


def moving_average_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day trailing mean of new cases and deaths for every current municipal report."""
    return series.moving_average_7d(_panel(spark, source_dir))


def cumulative_decrease_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal reports whose cumulative cases or deaths fell below the previous report's."""
    return series.cumulative_decrease_report(_panel(spark, source_dir))


def cumulative_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports whose cumulative count is not the previous cumulative plus the new count."""
    return series.cumulative_consistency(_panel(spark, source_dir))


def cumulative_monotone_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's cumulative cases repaired into the closest non-decreasing series."""
    return series.cumulative_monotone_repair(_panel(spark, source_dir))


def new_cases_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next ``horizon`` days of new cases per municipality from its reported history."""
    return series.new_cases_forecast(_panel(spark, source_dir))


def coherent_cases_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next week's new cases of every municipality, state, region and the nation, so that all levels add up."""
    return hierarchy.coherent_cases_forecast(_panel(spark, source_dir), read_table(spark, source_dir, "estados"))


def reporting_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal reports whose new counts are implausible for that place and time."""
    return series.reporting_anomaly_detection(_panel(spark, source_dir))


# ------------------------------------------------------------ totals

def state_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and date, sums of current municipal reports and how many places reported."""
    return aggregates.state_daily_totals(_panel(spark, source_dir))


def region_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and date, new cases and deaths of current municipal reports."""
    return aggregates.region_daily_totals(_panel(spark, source_dir), _estados(spark, source_dir))


def epi_week_state_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly (Sunday-start) new cases and deaths per state from current municipal reports."""
    return aggregates.epi_week_state_totals(_panel(spark, source_dir))


def week_over_week_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-over-week change of new cases per state, by Sunday-start week."""
    return aggregates.week_over_week_growth(_panel(spark, source_dir))


def health_region_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per health region, sums over each municipality's latest report and the incidence."""
    return aggregates.health_region_summary(_panel(spark, source_dir))


def metro_interior_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metropolitan against interior municipalities per state, on their latest reports."""
    return aggregates.metro_interior_comparison(_panel(spark, source_dir))


def state_ranking_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """States ranked by mortality per 100,000 on the last date that has state rows."""
    return aggregates.state_ranking_latest(_panel(spark, source_dir))


def top_places_per_state_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, the ``k`` municipalities with the highest incidence on their latest report."""
    return aggregates.top_places_per_state_latest(_panel(spark, source_dir))


def state_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current state row against the sum of its current municipal rows on that date."""
    return aggregates.state_reconciliation(_panel(spark, source_dir))


def national_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current national row against the sum of the current state rows on that date."""
    return aggregates.national_reconciliation(_panel(spark, source_dir))


def register_population_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's population against the sum of its municipalities' in the register."""
    return aggregates.register_population_check(_municipios(spark, source_dir), _estados(spark, source_dir))


def approx_distinct_places_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct municipalities that ever reported, per state (HyperLogLog++)."""
    return aggregates.approx_distinct_places_per_state(_panel(spark, source_dir))


def approx_daily_reporting_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct municipalities reporting on each date (HyperLogLog++)."""
    return aggregates.approx_daily_reporting_places(_panel(spark, source_dir))


def approx_incidence_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of municipal incidence per region."""
    return aggregates.approx_incidence_percentiles(_panel(spark, source_dir), _estados(spark, source_dir))


# ------------------------------------------------------------ quality and profiles

def panel_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct panel row once (every column equal, NULL equal to NULL)."""
    return quality.panel_exact_dedup(_panel(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per panel column: total rows, NULL rows and, for text columns, blank rows."""
    return quality.null_profile(_panel(spark, source_dir))


def duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: rows, exact repeats, and place-days revised anywhere in the panel."""
    return quality.duplicate_profile(_panel(spark, source_dir))


def late_report_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per extract file by publication delay bucket, with the largest delay."""
    return quality.late_report_profile(_panel(spark, source_dir))


def register_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal panel values that disagree with the municipality register, with row counts."""
    return quality.register_conformance(_panel(spark, source_dir), _municipios(spark, source_dir))


def csv_file_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: cleaned header, whether it matches, BOM, CRLF and line count."""
    return quality.csv_file_header_check(_lines(spark, source_dir))


def csv_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data line of the extracts that cannot be loaded, with the first reason."""
    return quality.csv_line_quarantine(_lines(spark, source_dir))


def csv_schema_inference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types inferred from the raw extract lines, by position and expected name."""
    return quality.csv_schema_inference(_lines(spark, source_dir))


def message_partition_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range, gaps, keyless and out-of-order messages."""
    return quality.message_partition_audit(_messages(spark, source_dir))


def bulletin_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly bulletin: new cases and deaths by region, state and week, with all subtotals."""
    return aggregates.bulletin_totals(_panel(spark, source_dir), read_table(spark, source_dir, "estados"))


def reproduction_number_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's effective reproduction number by day."""
    return aggregates.reproduction_number_daily(_panel(spark, source_dir))


def series_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phases of steady level in each municipality's new-case series."""
    return series.series_level_shifts(_panel(spark, source_dir))


def message_panel_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each update message beside what the extracts had published when it was sent."""
    return topic.message_panel_asof(_panel(spark, source_dir), _messages(spark, source_dir))


# ------------------------------------------------------------ stores, sinks and publishing
# These run their writes into a fresh folder of the shared checkpoint location
# and a fresh database, then return what they read back.

def panel_partitioned_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the external panel table (one directory per municipality); return it read back."""
    root = run_dir(spark, "panel-store")
    db = fresh_database("painel_store")
    return publish.store_panel(_panel(spark, source_dir), f"{db}.municipio", f"{root}/municipio")


def panel_csv_table_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel as a delimited-text table, one directory per municipality; return it read back."""
    root = run_dir(spark, "panel-csv-store")
    db = fresh_database("painel_csv")
    return publish.store_panel(_panel(spark, source_dir), f"{db}.municipio", f"{root}/municipio", format="csv")


def storage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, files and bytes in each municipality's directory of a freshly stored panel."""
    root = run_dir(spark, "storage-audit")
    db = fresh_database("painel_audit")
    publish.store_panel(_panel(spark, source_dir), f"{db}.municipio", f"{root}/municipio")
    return audit_storage(spark.table(f"{db}.municipio"), ["municipio"], f"{db}.municipio")


def partition_read(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """One municipality's rows of the stored panel, reading only its directory."""
    panel = _panel(spark, source_dir)
    root = run_dir(spark, "partition-read")
    db = fresh_database("painel_read")
    publish.store_panel(panel, f"{db}.municipio", f"{root}/municipio")
    if name is None:
        name = reports.first_municipality_name(panel)
    table = spark.table(f"{db}.municipio")
    return reports.partition_read(table, name)


def _publish_targets(root: str, database: str) -> publish.PublishTargets:
    return publish.PublishTargets(database=database, panel_path=f"{root}/municipio", parquet_root=f"{root}/parquet",
                                  messages=MessageSink.files(f"{root}/messages"))


def indicator_publish_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel, publish the three indicator groups and return the regional summary."""
    targets = _publish_targets(run_dir(spark, "publish"), fresh_database("covidbr"))
    return publish.run_pipeline(_panel(spark, source_dir), targets)


def catalog_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish into a fresh ``covidbr`` database and list its tables with type and row count.

    The database lies in the run's own folder, and only its registration is removed afterwards,
    so the next run starts afresh; a ``covidbr`` database that exists already is left alone and
    makes the job fail.
    """
    root = run_dir(spark, "catalog-audit")
    spark.sql(f"CREATE DATABASE {PUBLISH_DATABASE} LOCATION '{root}/{PUBLISH_DATABASE}.db'")
    try:
        publish.run_pipeline(_panel(spark, source_dir), _publish_targets(root, PUBLISH_DATABASE))
        listed = list_saved_tables(spark, PUBLISH_DATABASE)
        return spark.createDataFrame(listed.collect(), listed.schema)  # three rows
    finally:
        spark.sql(f"DROP DATABASE {PUBLISH_DATABASE} CASCADE")


def extract_folder_publish_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw extract files, publish the indicators and return the regional summary."""
    root = run_dir(spark, "extract-publish")
    targets = _publish_targets(root, fresh_database("covidbr_extracts"))
    return publish.publish_extracts(_lines(spark, source_dir), targets, f"{root}/quarentena")


def dashboard_index_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First refresh of the dashboard's index: every place-day published in the last 90 days."""
    return publish.refresh_dashboard_index(_panel(spark, source_dir), run_dir(spark, "dashboard-index"))


def recovery_tables_save(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the recovery peaks as two catalog tables; return what they hold."""
    db = fresh_database("painel_recovery")
    headline = indicators.headline_indicators(_panel(spark, source_dir), list(publish.RECOVERY_TABLES))
    publish.save_recovery_tables(headline, db)
    return publish.read_recovery_tables(spark, db)


def case_indicators_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the case peaks as three Snappy Parquet folders; return what they hold."""
    root = run_dir(spark, "case-parquet")
    headline = indicators.headline_indicators(_panel(spark, source_dir), publish.CASE_FOLDERS)
    publish.save_case_folders(headline, root)
    return publish.read_case_folders(spark, root)


def death_indicator_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Send the death peaks as JSON messages, one topic each; return the messages."""
    sink = MessageSink.files(run_dir(spark, "death-messages"))
    headline = indicators.headline_indicators(_panel(spark, source_dir), list(publish.DEATH_TOPICS))
    publish_messages(publish.death_messages(headline), sink)
    return read_messages(spark, sink)


def search_index_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the regional summary as search-index bulk lines keyed by region."""
    return publish.search_index_export(_panel(spark, source_dir), run_dir(spark, "search-index"))


# ------------------------------------------------------------ loads

def csv_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse raw extract lines, quarantine what cannot load, store the rest by municipality."""
    root = run_dir(spark, "extract-ingest")
    db = fresh_database("painel_ingest")
    result = loads.csv_extract_ingest(_lines(spark, source_dir), f"{db}.municipio", f"{root}/municipio",
                                      f"{db}.quarentena", f"{root}/quarentena",
                                      f"{db}.relatorio", f"{root}/relatorio")
    return result.rows


def panel_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store rows that pass validation and set the others aside with their first failing check."""
    root = run_dir(spark, "panel-quarantine")
    db = fresh_database("painel_valid")
    return loads.panel_quarantine(_panel(spark, source_dir), _municipios(spark, source_dir),
                                  f"{db}.municipio", f"{root}/municipio", f"{db}.quarentena",
                                  f"{root}/quarentena")


def panel_correction_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the regular extracts, then merge the correction extracts into the same table."""
    root = run_dir(spark, "correction-upsert")
    db = fresh_database("painel_upsert")
    return loads.panel_correction_upsert(_panel(spark, source_dir), f"{db}.painel_atual", f"{root}/painel_atual")


def extract_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract files in two runs, the first stopped early; return the stored panel."""
    root = run_dir(spark, "incremental-load")
    db = fresh_database("painel_incremental")
    target = loads.IncrementalTarget(f"{db}.painel_atual", f"{root}/painel_atual",
                                     f"{db}.arquivos_carregados", f"{root}/arquivos_carregados")
    panel = _panel(spark, source_dir)
    loads.extract_incremental_load(panel, target, files_per_batch=2, max_batches=1)   # a run that stops early
    loads.extract_incremental_load(panel, target)                  # the restart finishes the rest
    return loads.read_current(spark, target.table)


def extract_withdrawal(spark: SparkSession, source_dir: str, arquivo: str | None = None) -> DataFrame:
    """Load all extract files, then withdraw one, by default the latest correction; return what changed."""
    panel = _panel(spark, source_dir)
    store = withdrawal.VersionedPanel(fresh_database("painel_versoes"), run_dir(spark, "withdrawal"))
    withdrawal.load_versions(panel, store)
    return withdrawal.withdraw_file(spark, store, arquivo or withdrawal.latest_correction(panel))


def quarantine_reprocess_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the acceptable extract lines, then repair and load what was rejected; return each line's outcome."""
    root, db = run_dir(spark, "reprocess"), fresh_database("painel_reprocesso")
    lines = _lines(spark, source_dir)
    loads.csv_extract_ingest(lines, f"{db}.municipio", f"{root}/municipio", f"{db}.quarentena", f"{root}/quarentena",
                             f"{db}.relatorio", f"{root}/relatorio")
    return reprocess.reprocess_quarantine(lines, f"{db}.municipio", f"{db}.restantes", f"{root}/restantes")


def panel_store_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the extract files one after another, then compact the table; return files before and after."""
    root, table = run_dir(spark, "compaction"), f"{fresh_database('painel_compacto')}.municipio"
    panel = _panel(spark, source_dir)
    for row in panel.select("arquivo").distinct().orderBy("arquivo").collect():
        compaction.append_extract(panel.filter(F.col("arquivo") == row.arquivo), table, f"{root}/municipio")
    return compaction.compact_table(spark, table, f"{root}/municipio", f"{root}/copias")


# ------------------------------------------------------------ update stream
# The staged topic file is read as a stream; each job runs to the end of the
# available input, then returns the table it maintains.

MESSAGE_FILE = "painel_mensagens.parque[t]"  # a pattern, since a plain stream path must be a folder


def _stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged topic as a stream, whether it is one file or a folder of part files."""
    from boletim.sources.messages import read_message_stream
    return read_message_stream(spark, f"{source_dir}/{MESSAGE_FILE}")


def message_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every usable update message into the panel table (winner per municipality and day); return the table."""
    from boletim.streaming import ingest
    targets = ingest.StreamTargets(fresh_database("painel_stream"), run_dir(spark, "message-ingest"))
    ingest.run_ingest(_stream(spark, source_dir), targets)
    return ingest.read_ingested(spark, targets)


def extract_topic_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One municipal panel from the extracts and the update topic, the latest row of either; return the table."""
    from boletim.streaming import ingest, merged
    targets = ingest.StreamTargets(fresh_database("painel_fontes"), run_dir(spark, "topic-merge"))
    merged.load_extracts(_panel(spark, source_dir), targets)
    merged.run_topic(_stream(spark, source_dir), targets)
    return merged.read_merged(spark, targets)


def message_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream every unusable update message, with its reason, into a quarantine folder; return what it holds."""
    from boletim.streaming import ingest
    root = run_dir(spark, "message-quarantine")
    ingest.run_quarantine_stream(_stream(spark, source_dir), f"{root}/quarentena", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/quarentena").select(
        "partition", "offset", "timestamp", "key", "value", "reason")


def stream_latest_per_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each municipality's latest reported day from the stream in a table; return the table."""
    from boletim.streaming import views
    root = run_dir(spark, "latest-per-place")
    table = f"{fresh_database('painel_latest')}.ultimo_por_municipio"
    views.run_latest_per_place(_stream(spark, source_dir), table, f"{root}/ultimo", f"{root}/_checkpoint")
    return views.read_latest_per_place(spark, table)


def stream_state_daily_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily new cases and deaths per state from the stream, late updates dropped; return all windows."""
    from boletim.streaming import views
    root = run_dir(spark, "state-windows")
    targets = views.WindowTargets(fresh_database("painel_windows"), root)
    views.run_state_daily_windows(_stream(spark, source_dir), targets, f"{root}/_checkpoint")
    return views.read_state_daily_windows(spark, targets)


def stream_death_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the death-group indicators current over the stream, publishing changes; return the current messages."""
    from boletim.streaming import ingest, views
    targets = views.DeathTargets(ingest.StreamTargets(fresh_database("painel_deaths"),
                                                      run_dir(spark, "death-indicators")))
    views.run_death_indicators(_stream(spark, source_dir), targets)
    return views.read_death_indicators(spark, targets)


def stream_outbreak_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbreak alerts per municipality from the stream, published as they open and close; return all alerts."""
    from boletim.streaming import alerts
    targets = alerts.AlertTargets(run_dir(spark, "outbreak-alerts"))
    alerts.run_outbreak_alerts(_stream(spark, source_dir), targets)
    return alerts.read_outbreak_alerts(spark, targets)


def stream_message_confirmation(spark: SparkSession, source_dir: str) -> DataFrame:
    """When a published extract row confirmed each update message, if one did in time; return all usable messages."""
    from boletim.streaming import confirmations
    targets = confirmations.ConfirmationTargets(run_dir(spark, "confirmations"))
    panel = confirmations.read_panel_stream(spark, f"{source_dir}/painel.parque[t]")
    confirmations.run_confirmations(_stream(spark, source_dir), panel, targets)
    return confirmations.read_confirmations(spark, targets)
