"""Entry points that run the business reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.analytics import demand, mart, revenue, traffic, zone_graph
from meterline.plans.cleaning.tables import cleaned_trips
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, miles, fares, tips and revenue by day and vendor, with subtotals and a grand total."""
    return revenue.aggregate_revenue_by_day_and_vendor(cleaned_trips(spark, data_dir))


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment method shares and tip rates per pickup district."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return revenue.compute_payment_mix(cleaned_trips(spark, data_dir), zones_df)


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trips and revenue by origin and destination district."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return revenue.aggregate_weekly_district_flows(
        cleaned_trips(spark, data_dir), zones_df
    )


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups and dropoffs per zone and hour, showing vehicle shortages and surpluses."""
    return demand.compute_hourly_net_flow(cleaned_trips(spark, data_dir))


def zone_car_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's pickups that occur shortly after a dropoff in the same zone."""
    return demand.count_pickups_after_dropoffs(cleaned_trips(spark, data_dir))


def daily_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily pickups with the previous week and flag surges."""
    return demand.compute_daily_trend(cleaned_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a lower bound on fleet size."""
    return demand.compute_daily_peak_concurrency(cleaned_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes from each zone, with mean fare and median duration."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return traffic.get_busiest_routes(cleaned_trips(spark, data_dir), zones_df)


def speed_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic speed for each hour of the week."""
    return traffic.compute_weekly_speed_profile(cleaned_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank: its long-run share of vehicles that follow the observed trips."""
    return zone_graph.compute_zone_pagerank(cleaned_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times between zones, based on median direct trip durations."""
    return zone_graph.compute_shortest_paths(cleaned_trips(spark, data_dir))


def publish_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip facts with zone, date and payment dimensions, and return them joined."""
    path = new_scratch_path(spark, "mart")
    zones_df = read_table(spark, data_dir, "taxi_zones")
    mart.publish_mart(cleaned_trips(spark, data_dir), zones_df, path)
    return mart.read_mart(spark, path)
