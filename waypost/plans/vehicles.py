"""Jobs that analyse vehicle activity by location."""

from pyspark.sql import DataFrame, SparkSession

from waypost.analyses import overlap, vehicles
from waypost.sources.inputs import Source, read_passages


def common_vehicles_by_area(
    spark: SparkSession, source: Source, *, area_a: str = "01", area_b: str = "02"
) -> DataFrame:
    """Return the vehicles seen in both areas."""
    return overlap.common_vehicles(read_passages(spark, source), area_a, area_b)


def common_vehicles_by_checkpoint(
    spark: SparkSession,
    source: Source,
    *,
    checkpoint_a: str = "0001",
    checkpoint_b: str = "0002"
) -> DataFrame:
    """Return the vehicles seen at both checkpoints, with visit counts and the time gap between visits."""
    return overlap.common_vehicle_visits(
        read_passages(spark, source), checkpoint_a, checkpoint_b
    )


def common_vehicle_tracks(
    spark: SparkSession, source: Source, *, area_a: str = "01", area_b: str = "02"
) -> DataFrame:
    """Return the daily track of each vehicle seen in both areas on the same day."""
    return overlap.common_vehicle_tracks(read_passages(spark, source), area_a, area_b)


def area_overlap_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count the vehicles common to each pair of areas."""
    return overlap.area_overlap_matrix(read_passages(spark, source))


def hourly_plate_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List all plates read per checkpoint and hour, for lookups by location and time."""
    return vehicles.hourly_plate_lists(read_passages(spark, source))


def plate_fragment_search(
    spark: SparkSession, source: Source, *, fragment: str = "c"
) -> DataFrame:
    """Find the plates read at each checkpoint that contain the substring ``fragment``."""
    return vehicles.plates_containing(read_passages(spark, source), fragment)


def vehicle_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each vehicle's driving times, locations and speeds."""
    return vehicles.vehicle_profiles(read_passages(spark, source))


def daily_new_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, new and returning vehicles per area and day."""
    return vehicles.daily_new_vehicles(read_passages(spark, source))
