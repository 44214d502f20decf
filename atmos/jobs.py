"""Ready-to-run jobs over a folder of tables.

Each function takes a session and the folder holding the tables (``site_days``,
``daily_raw``, ``landing_files``, ``feed_messages``, ``reading_messages``,
``feed_locations``, each stored as ``<name>.parquet``) and returns the job's result
as a DataFrame.  Writing the result (Parquet table, report collection, topic) is
left to the caller or to ``atmos.cli``.  Jobs that refresh stored tables and collections
write them to a fresh folder under ``spark.checkpoint.dir`` and return what they stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atmos.plans import cleaning, forecast, quality, recovery, refresh, reports, standards, weather
from atmos.session import new_run_folder
from atmos.sources.collections import write_collection
from atmos.sources.files import read_table
from atmos.sources.landing import parse_export_files

SITE_DAYS = "site_days"
DAILY_RAW = "daily_raw"
LANDING_FILES = "landing_files"
LANDING_BACKLOG = "landing_backlog"
FEED_MESSAGES = "feed_messages"
READING_MESSAGES = "reading_messages"
FEED_LOCATIONS = "feed_locations"


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SITE_DAYS)


# --- cleaning -------------------------------------------------------------------


def clean_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The typed daily table from the raw export."""
    return cleaning.clean_daily(read_table(spark, folder, DAILY_RAW))


def clean_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Landing folder to clean daily table in one batch."""
    return cleaning.clean_daily(parse_export_files(read_table(spark, folder, LANDING_FILES)))


def _landed_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return parse_export_files(read_table(spark, folder, LANDING_BACKLOG), keep=("modificationTime", "line"))


def merge_export_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after a backlog of export files: corrected site-days replaced, new ones added."""
    return cleaning.merge_exports(_daily(spark, folder), _landed_backlog(spark, folder))


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flat readings of the raw feed, keyed by topic position."""
    return cleaning.flatten_feed(read_table(spark, folder, FEED_MESSAGES))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the clean topic, keyed by topic position."""
    return cleaning.decode_readings(read_table(spark, folder, READING_MESSAGES))


def encode_readings_json(spark: SparkSession, folder: str) -> DataFrame:
    """The clean topic's messages (NULL key, JSON value) for every raw feed message."""
    return cleaning.encode_readings(clean_readings(spark, folder))


def dropped_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily rows the cleaner drops, with how many measures are missing."""
    return cleaning.missing_measures(read_table(spark, folder, DAILY_RAW))


def recover_missing_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily rows dropped only for a missing AQI, with the AQI that like concentrations were given."""
    return recovery.recover_missing_aqi(read_table(spark, folder, DAILY_RAW))


# --- data quality ---------------------------------------------------------------


def feed_message_status(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed messages counted by reported status (NULL: not a JSON object or no status)."""
    return quality.feed_message_status(read_table(spark, folder, FEED_MESSAGES))


def raw_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: NULL values and values the cleaner cannot parse."""
    return quality.raw_daily_profile(read_table(spark, folder, DAILY_RAW))


def feed_location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Usable readings per polled location and the time of the latest."""
    return quality.feed_location_coverage(
        read_table(spark, folder, FEED_LOCATIONS), read_table(spark, folder, FEED_MESSAGES)
    )


def repeated_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once for one city, state and time, with distinct versions."""
    return quality.repeated_polls(read_table(spark, folder, FEED_MESSAGES))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: eligible for ingest, data lines, files with identical bytes."""
    return quality.landing_file_audit(read_table(spark, folder, LANDING_FILES))


def dedupe_site_days(spark: SparkSession, folder: str) -> DataFrame:
    """One deterministic whole row per site (state, county, number) and day."""
    return quality.dedupe_site_days(_daily(spark, folder))


def duplicate_site_days(spark: SparkSession, folder: str) -> DataFrame:
    """Site-days reported more than once and how many distinct versions each has."""
    return quality.duplicate_site_days(_daily(spark, folder))


def monitoring_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days without a report between two reported days of a site."""
    return quality.monitoring_gaps(_daily(spark, folder))


def sudden_aqi_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 10 AQI points above the same place's reading before."""
    return quality.sudden_aqi_jumps(decode_readings(spark, folder))


def site_days_with_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily row tagged with a unique 64-bit row id."""
    return quality.with_row_id(_daily(spark, folder))


# --- refreshes ------------------------------------------------------------------


def _refreshed(spark: SparkSession, table: str, collections: str) -> DataFrame:
    """The figures of the ten reports, made from a stored daily table and read back from their collections."""
    daily = refresh.read_daily_table(spark, table).drop("year")
    refresh.refresh_reports(daily, lambda name, report: write_collection(report, fmt="parquet", path=f"{collections}/{name}"))
    return refresh.all_figures(lambda name: spark.read.parquet(f"{collections}/{name}"))


def scheduled_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw export, make the ten reports from the stored clean table, replace their collections."""
    run = new_run_folder(spark, "scheduled_report_refresh")
    refresh.write_daily_table(clean_daily(spark, folder), f"{run}/daily")
    return _refreshed(spark, f"{run}/daily", f"{run}/collections")


def backlog_report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Reported figures that change when a backlog of export files is merged into the stored daily table."""
    run = new_run_folder(spark, "backlog_report_changes")
    refresh.write_daily_table(_daily(spark, folder), f"{run}/daily")
    old = _refreshed(spark, f"{run}/daily", f"{run}/collections-before")
    refresh.update_daily_table(f"{run}/daily", _landed_backlog(spark, folder))
    return refresh.changed_figures(old, _refreshed(spark, f"{run}/daily", f"{run}/collections"))


# --- reports --------------------------------------------------------------------


def raw_state_average_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw export, then the state AQI report."""
    return reports.state_average_aqi(clean_daily(spark, folder))


def sites_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct site numbers per state, as the historical report counts them."""
    return reports.sites_per_state(_daily(spark, folder))


def sites_per_state_full_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites (county and number) per state."""
    return reports.sites_per_state(_daily(spark, folder), site_key=("county", "site_num"))


def global_mean_no2(spark: SparkSession, folder: str) -> DataFrame:
    """National NO2: mean over site numbers of each site's mean daily concentration."""
    return reports.global_mean(_daily(spark, folder), "NO2")


def global_mean_by_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """National mean of site means for all four pollutants, sites by state, county and number."""
    return reports.global_mean_by_pollutant(_daily(spark, folder))


def top_ozone_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The five cities with the highest ozone AQI, each city's sites weighted equally."""
    return reports.top_cities(_daily(spark, folder), "O3", 5)


def top_cities_by_pollutant(spark: SparkSession, folder: str) -> DataFrame:
    """The five cities with the highest AQI for every pollutant."""
    return reports.top_cities_by_pollutant(_daily(spark, folder), 5)


def top_cities_state_qualified(spark: SparkSession, folder: str) -> DataFrame:
    """The five (state, city) pairs with the highest ozone AQI."""
    return reports.top_cities_state_qualified(_daily(spark, folder), "O3", 5)


def state_average_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Average AQI per state and pollutant, each (site number, day) counted once."""
    return reports.state_average_aqi(_daily(spark, folder))


def state_average_aqi_full_key(spark: SparkSession, folder: str) -> DataFrame:
    """Average AQI per state and pollutant, each (state, county, number, day) counted once."""
    return reports.state_average_aqi(_daily(spark, folder), site_key=reports.FULL_SITE)


def winter_combined_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Average combined AQI per city over 21 December to 20 March, highest first."""
    return reports.winter_combined_aqi(_daily(spark, folder))


def winter_combined_aqi_state_city(spark: SparkSession, folder: str) -> DataFrame:
    """Winter combined AQI per (state, city), same-named cities kept apart."""
    return reports.winter_combined_aqi(
        _daily(spark, folder), by=("state", "city"), site_key=reports.FULL_SITE
    )


def monthly_peak_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of daily maxima per calendar month for each pollutant, in time order."""
    return reports.monthly_peak_trend(_daily(spark, folder))


def monthly_peak_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of daily maxima per state and calendar month for each pollutant."""
    return reports.monthly_peak_trend(_daily(spark, folder), by=("state",))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the monthly peak trend."""
    return reports.preview(reports.monthly_peak_trend(_daily(spark, folder)), 20)


def common_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent hour of the daily maximum per county and pollutant, with its count."""
    return reports.common_peak_hour(_daily(spark, folder))


def peak_hour_by_state_county(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent peak hour per (state, county) and pollutant."""
    return reports.common_peak_hour(_daily(spark, folder), by=("state", "county"))


def peak_hours_outer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The peak-hour report as four per-pollutant tables merged by full outer joins."""
    return reports.peak_hours_outer_merge(_daily(spark, folder))


def rolling_aqi_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 30-row standard deviation of each AQI within a city, for every row."""
    return reports.rolling_aqi_stddev(_daily(spark, folder))


def volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cities ranked by average rolling AQI deviation, most volatile first."""
    return reports.volatility_ranking(_daily(spark, folder))


def volatility_ranking_state_city(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility ranking with cities qualified by state."""
    return reports.volatility_ranking(_daily(spark, folder), by=("state", "city"))


def no2_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares NO2 AQI trend per day for each state, fastest rise first."""
    return reports.aqi_trend(_daily(spark, folder), "NO2")


def aqi_trend_all_pollutants(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares AQI trend per pollutant and state, ranked within the pollutant."""
    return reports.aqi_trend_all_pollutants(_daily(spark, folder))


def seasonal_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Average AQI per year and season, years ranked within each season."""
    return reports.seasonal_ranking(_daily(spark, folder))


def monitoring_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct sites and distinct days per state and year."""
    return reports.monitoring_coverage(_daily(spark, folder))


def state_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean concentration and mean AQI of each pollutant per state and year."""
    return reports.state_year_means(_daily(spark, folder))


def rows_with_any_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows that carry at least one AQI value."""
    return reports.rows_with_any_aqi(_daily(spark, folder))


def arbitrary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any 100 daily rows, for a quick look at the table."""
    return _daily(spark, folder).limit(100)


def aqi_category_days(spark: SparkSession, folder: str) -> DataFrame:
    """Site-days per state, year and AQI category of the day's overall AQI."""
    return reports.aqi_category_days(_daily(spark, folder))


def reading_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How far clean readings trail their arrival, per state, against a 10-minute allowance."""
    return quality.reading_lateness(read_table(spark, folder, READING_MESSAGES))


def standard_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Site-days per state and year above each pollutant's 1-hour standard."""
    return reports.standard_exceedances(_daily(spark, folder))


def site_design_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's three-year design values for NO2 and SO2 against the US 1-hour standards."""
    return standards.site_design_values(_daily(spark, folder))


def weather_effect_on_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """How live AQI changes with temperature, humidity, air pressure and wind together, per state."""
    return weather.weather_effect_on_aqi(decode_readings(spark, folder))


def no2_aqi_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's NO2 AQI on the days of the latest year, forecast from the days before."""
    return forecast.forecast_latest_year(_daily(spark, folder))
