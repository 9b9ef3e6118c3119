"""Jobs over a folder of Parquet tables: one function per query, each taking
the session and the folder and returning a DataFrame.

The folder holds ``car_readings``, ``snapshots``, ``poll_requests`` and
``car_watchlist`` as ``<name>.parquet``.  Jobs that store tables write them
below the session's checkpoint folder and return what they read back.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetscope.operators import consumption as C
from fleetscope.operators import fleet as FL
from fleetscope.operators import movement as M
from fleetscope.operators import pairs as P
from fleetscope.operators import quality as Q
from fleetscope.operators import snapshots as S
from fleetscope.operators import watched as W
from fleetscope.functions.json_fields import allow_repeated_keys
from fleetscope.plans import forecast, reports, unique_cars
from fleetscope.plans.ingest import ReadingsStore
from fleetscope.plans.layout import cluster_readings as write_clustered, read_clustered
from fleetscope.plans.state import LatestStateTable
from fleetscope.session import new_work_dir
from fleetscope.sources.tables import read_table

# car whose history the single-car query shows by default: the busiest car
HISTORY_CAR = 4077


def _readings(spark, base) -> DataFrame:
    return read_table(spark, base, "car_readings")


def _snapshots(spark, base) -> DataFrame:
    allow_repeated_keys(spark)
    return read_table(spark, base, "snapshots")


def _summary(spark, base) -> DataFrame:
    return S.poll_summary(_snapshots(spark, base))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, for plans that read it several times."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- pairs and consumption -------------------------------------------------

def reading_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with its car's previous reading; n readings give n-1 pairs."""
    return P.reading_pairs(_readings(spark, base))


def consumption_events(spark: SparkSession, base: str) -> DataFrame:
    """Every fuel consumption event of the fleet (drop over 0.1 after an available reading)."""
    return P.consumption_events(_readings(spark, base))


def consumption_events_capped(spark: SparkSession, base: str) -> DataFrame:
    """Consumption events of the first ten cars with more than one reading."""
    return C.consumption_events_capped(_readings(spark, base))


def consumption_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: cars with history, all events, capped events."""
    r = _readings(spark, base)
    return C.consumption_summary(r, P.consumption_events(r), C.consumption_events_capped(r))


def first_drops(spark: SparkSession, base: str) -> DataFrame:
    """The first five capped events by car, time and reading id."""
    return C.first_drops(C.consumption_events_capped(_readings(spark, base)))


def consumption_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """The fuel consumption report as numbered text lines."""
    r = _readings(spark, base)
    capped = _stored(C.consumption_events_capped(r), "capped-events")
    return reports.consumption_report_lines(C.consumption_summary(r, capped, capped), C.first_drops(capped))


def watchlist_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Consumption events of the cars on the staff watchlist."""
    return C.for_watched_cars(P.consumption_events(_readings(spark, base)),
                              read_table(spark, base, "car_watchlist"))


def car_consumption_totals(spark: SparkSession, base: str) -> DataFrame:
    """Events, fuel consumed and event time span per car."""
    return C.car_consumption_totals(P.consumption_events(_readings(spark, base)))


def top_consuming_cars(spark: SparkSession, base: str) -> DataFrame:
    """The ten cars that consumed the most fuel."""
    return C.top_consuming_cars(C.car_consumption_totals(P.consumption_events(_readings(spark, base))))


def daily_fleet_consumption(spark: SparkSession, base: str) -> DataFrame:
    """Fleet consumption per calendar day."""
    return C.daily_fleet_consumption(P.consumption_events(_readings(spark, base)))


def consumption_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Consumption per car model of the later reading."""
    return C.consumption_by_model(_readings(spark, base))


def refuel_events(spark: SparkSession, base: str) -> DataFrame:
    """Rises in fuel of more than five points between consecutive readings."""
    return P.refuel_events(_readings(spark, base))


def refuel_totals_by_car(spark: SparkSession, base: str) -> DataFrame:
    """Refuels per car with fuel added and the last refuel time."""
    return C.refuel_totals_by_car(P.refuel_events(_readings(spark, base)))


def unavailable_spells(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive readings in which a car could not be rented."""
    return P.unavailable_spells(_readings(spark, base))


def location_changes(spark: SparkSession, base: str) -> DataFrame:
    """Moves between consecutive readings by normalized address text."""
    return P.location_changes(_readings(spark, base))


def car_trip_segments(spark: SparkSession, base: str) -> DataFrame:
    """Rentals with their duration, fuel used and distance."""
    return M.car_trip_segments(_readings(spark, base))


def trip_flows_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Rentals between each pair of map cells."""
    return M.trip_flows_by_area(M.car_trip_segments(_readings(spark, base)))


def car_position_jumps(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive readings too far apart for the time between them."""
    return M.car_position_jumps(_readings(spark, base))


def car_hourly_states(spark: SparkSession, base: str) -> DataFrame:
    """Each car's last known state at every full hour."""
    return M.car_hourly_states(_readings(spark, base))


def poll_lateness(spark: SparkSession, base: str) -> DataFrame:
    """How long after its schedule each poll ran."""
    return M.poll_lateness(read_table(spark, base, "poll_requests"), read_table(spark, base, "snapshots"))


# --- fleet statistics and histories ----------------------------------------

def fleet_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row: readings, first and last time, distinct cars."""
    return FL.fleet_stats(_readings(spark, base))


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """The five newest readings of the fleet with an availability label."""
    return FL.latest_readings(_readings(spark, base))


def stats_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """The fleet statistics report as numbered text lines."""
    return reports.stats_report_lines(_readings(spark, base))


def car_history(spark: SparkSession, base: str, car_id: int = HISTORY_CAR) -> DataFrame:
    """One car's fuel and availability over time, numbered oldest first."""
    return FL.car_history(_readings(spark, base), car_id)


def car_history_lines(spark: SparkSession, base: str, car_id: int = HISTORY_CAR) -> DataFrame:
    """One car's history as text lines."""
    return reports.car_history_lines(_readings(spark, base), car_id)


def cars_with_history(spark: SparkSession, base: str) -> DataFrame:
    """Readings per car for cars with more than one reading."""
    return C.cars_with_history(_readings(spark, base))


def watchlist_readings(spark: SparkSession, base: str) -> DataFrame:
    """Full histories of the watched cars, numbered per car."""
    return FL.watchlist_readings(_readings(spark, base), read_table(spark, base, "car_watchlist"))


def watchlist_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Every watched car with its listing counts and last reading."""
    return FL.watchlist_latest_state(_readings(spark, base), read_table(spark, base, "car_watchlist"))


def state_when_watched(spark: SparkSession, base: str) -> DataFrame:
    """The state of each watched car at the moment staff listed it."""
    return W.state_when_watched(_readings(spark, base), read_table(spark, base, "car_watchlist"))


def fleet_availability_by_poll(spark: SparkSession, base: str) -> DataFrame:
    """Readings, cars and available share per poll time."""
    return FL.fleet_availability_by_poll(_readings(spark, base))


def hourly_availability_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Available share per reported zone and hour."""
    return FL.hourly_availability_by_zone(_readings(spark, base))


def zone_availability_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast shares of available cars per zone and hour of the last week,
    by a model trained on the time before, against the actual ones."""
    return forecast.zone_availability_forecast(_readings(spark, base), new_work_dir(spark, "availability-model"))


def unique_cars_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct cars in every span of days, from daily summaries."""
    summaries = unique_cars.DailyCarSummaries(spark, new_work_dir(spark, "daily-cars"))
    return unique_cars.unique_cars_any_period(summaries.add(_readings(spark, base)))


def stale_cars(spark: SparkSession, base: str) -> DataFrame:
    """Cars silent for more than a day before the newest reading."""
    return FL.stale_cars(_readings(spark, base))


def car_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """Per car: readings, time span, available and fuel-less readings."""
    return FL.car_activity_span(_readings(spark, base))


def repeated_listings(spark: SparkSession, base: str) -> DataFrame:
    """Cars listed more than once in one poll, and whether copies differ."""
    return FL.repeated_listings(_readings(spark, base))


def daily_reading_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings, cars and polls per day."""
    return FL.daily_reading_counts(_readings(spark, base))


def zone_hourly_fleet_size(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cars, polls and available cars per reported zone and hour."""
    return FL.zone_hourly_fleet_size(_readings(spark, base))


def car_daily_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Share of unavailable readings per car and day."""
    return FL.car_daily_utilization(_readings(spark, base))


def approx_unique_cars_daily(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cars per day from a HyperLogLog++ sketch."""
    return FL.approx_unique_cars_daily(_readings(spark, base))


def approx_fuel_quantiles_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """10th, 50th and 90th percentile fuel per zone from a quantile sketch."""
    return FL.approx_fuel_quantiles_by_zone(_readings(spark, base))


def range_fuel_fit_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of reported range on fuel per model."""
    return FL.range_fuel_fit_by_model(_readings(spark, base))


# --- quality ---------------------------------------------------------------

def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Readings stored after a reading of a later time."""
    return Q.late_arrivals(_readings(spark, base))


def readings_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing each of eleven data-quality checks."""
    return Q.readings_quality_report(_readings(spark, base))


def plate_history(spark: SparkSession, base: str) -> DataFrame:
    """Normalized plates each car reported, with counts and time span."""
    return Q.plate_history(_readings(spark, base))


def plates_shared_by_cars(spark: SparkSession, base: str) -> DataFrame:
    """Normalized plates reported for two or more cars."""
    return Q.plates_shared_by_cars(_readings(spark, base))


def parsed_positions(spark: SparkSession, base: str) -> DataFrame:
    """Numeric coordinates from the text ones, NULL where unusable."""
    return Q.parsed_positions(_readings(spark, base))


def timestamp_text(spark: SparkSession, base: str) -> DataFrame:
    """Each reading's time as the collector's ISO text."""
    return Q.timestamp_text(_readings(spark, base))


# --- snapshots -------------------------------------------------------------

def snapshot_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Polls that fail validation, with the first failing rule."""
    return S.snapshot_rejects(_summary(spark, base))


def snapshot_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Cars retrieved and stored per accepted poll."""
    return S.snapshot_receipts(_summary(spark, base))


def explode_cars(spark: SparkSession, base: str) -> DataFrame:
    """One row per car-list element of each usable poll, with its position and JSON."""
    allow_repeated_keys(spark)
    return S.explode_cars(read_table(spark, base, "snapshots"))


def zone_reported_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Cars whose reported zone differs from the polled zone."""
    return S.zone_reported_mismatch(_stored(S.staged_cars(_snapshots(spark, base)), "staged-cars"))


def repeated_snapshot_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Polls whose body repeats an earlier poll's body verbatim."""
    return S.repeated_snapshot_bodies(_snapshots(spark, base))


def snapshot_poll_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes of more than twenty minutes in each zone's accepted polls."""
    return S.snapshot_poll_gaps(_stored(_summary(spark, base), "polls"))


def poll_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per scheduled request: snapshots landed, accepted, and whether any landed."""
    return S.poll_coverage(read_table(spark, base, "poll_requests"), _summary(spark, base))


def ingest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Ingest all landed snapshots into a new readings store as one batch."""
    store = ReadingsStore(spark, new_work_dir(spark, "ingest")).ensure()
    store.ingest(read_table(spark, base, "snapshots"), batch_id=0)
    return store.readings()


def append_snapshots_to_readings(spark: SparkSession, base: str) -> DataFrame:
    """The existing readings, read in place, followed by those of the
    snapshots with ids that continue from the largest existing one."""
    store = ReadingsStore(spark, new_work_dir(spark, "append"))
    store.ingest(read_table(spark, base, "snapshots"), batch_id=0)
    existing = _readings(spark, base)
    return existing.unionByName(store.readings(after=existing.agg(F.max("id")).first()[0] or 0))


def snapshot_consumption_events(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots ingested into a new store, then consumption events of the
    stored readings."""
    store = ReadingsStore(spark, new_work_dir(spark, "snapshot-events")).ensure()
    store.ingest(read_table(spark, base, "snapshots"), batch_id=0)
    return P.consumption_events(store.readings())


# --- layout and state ------------------------------------------------------

def cluster_readings(spark: SparkSession, base: str) -> DataFrame:
    """A copy of the readings clustered by car and time, read back."""
    path = new_work_dir(spark, "clustered")
    write_clustered(_readings(spark, base), path)
    return read_clustered(spark, path)


def car_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Merge all readings into a new state table, then merge them again."""
    table = LatestStateTable(spark, new_work_dir(spark, "latest-state"))
    r = _readings(spark, base)
    table.merge(r)
    return table.merge(r)
