"""Lookups on the menu, the catalog of bookable destinations, sailings and rooms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gangway.functions.values import read_price


def get_destinations(menu_entries: DataFrame) -> DataFrame:
    """Return each `destination` key with its `label` and `port`."""
    return menu_entries.where("kind = 'destination'").selectExpr(
        "choice AS destination", "label", "port"
    )


def get_sailings(menu_entries: DataFrame) -> DataFrame:
    """Return the sailings, with `start_date` and `end_date` as strings."""
    return menu_entries.where("kind = 'sailing'").selectExpr(
        "choice AS start_date", "end_date"
    )


def get_rooms(menu_entries: DataFrame) -> DataFrame:
    """Return the rooms, with `room_type` and `room_price` as strings."""
    return menu_entries.where("kind = 'room'").selectExpr(
        "choice AS room_type", "room_price"
    )


def get_room_prices(menu_entries: DataFrame) -> DataFrame:
    """Return each `room` with its numeric `list_price`, which is null if it cannot be parsed."""
    return get_rooms(menu_entries).select(
        col("room_type").alias("room"), read_price("room_price").alias("list_price")
    )


def offer_grid(menu_entries: DataFrame) -> DataFrame:
    """Cross join destinations, sailings and rooms to list every bookable offer."""
    grid = (
        get_destinations(menu_entries)
        .crossJoin(get_sailings(menu_entries))
        .crossJoin(get_rooms(menu_entries))
    )
    return grid.select(
        "destination",
        "start_date",
        "room_type",
        "label",
        "port",
        "end_date",
        "room_price",
    )
