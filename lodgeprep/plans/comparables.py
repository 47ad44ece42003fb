"""The price of each home beside those of its nearest comparable ones.

The search is exact and never compares all homes. Homes lie in cubes on the unit sphere, at several
sizes, each twice as large as the one before. A home starts at the smallest size at which its own cube
holds enough comparable homes, so dense and sparse areas look at about equally many. It is compared with
the homes in its cube and the 26 around it. Whatever lies outside of these is further away than the side
of a cube, so only homes nearer than that count; if they are too few, the home is tried again one size up.

All joins are sorted on both sides. The joined tables grow with the feed and hold much that repeats: a few
compressed MB, which would look small enough to broadcast, are hundreds in memory.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeprep.functions.parsing import parse_double, parse_integer
from lodgeprep.operators.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from lodgeprep.plans import sqlexpr as S
from lodgeprep.sources import feeds
from lodgeprep.sources.workspace import work_dir

NEAREST = 10
#: The side of the smallest cubes, about 130 m, and the size at which one cube holds everything.
SIDE, SIZES = 2e-5, 18
CUBE = ["x", "y", "z"]
KIND = ["room_type", "accommodates"]
PLACE = ["latitude", "longitude", *KIND]


def homes_of(latest: DataFrame) -> DataFrame:
    """The distinct homes with id, place, kind and a price above 0."""
    return latest.select(
        "id", parse_double("latitude").alias("latitude"), parse_double("longitude").alias("longitude"),
        "room_type", parse_integer("accommodates").alias("accommodates"),
        parse_double("price", strip="$,").alias("price")).dropna().where("price > 0").distinct()


def _with_cubes(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.floor(v / SIDE) for c, v in zip(
        CUBE, unit_vector(F.col("latitude"), F.col("longitude")), strict=True)})


def nearest_homes(homes: DataFrame, n: int = NEAREST) -> DataFrame:
    """For each id, place and kind in ``homes``, up to ``n`` rows (id, latitude, longitude, room_type,
    accommodates, km, near_id, near_price): the nearest homes of the same kind with another id.

    Of homes at one distance, those with the smaller id come first, then those with the smaller price.
    """
    work_dir(homes.sparkSession)
    # Of the homes at one place no one needs more than the first n of the first n + 1 ids. So a building
    # with any number of homes costs little.
    first = Window.partitionBy(*PLACE).orderBy("id")
    own = Window.partitionBy(*PLACE, "id").orderBy("price")
    known = _with_cubes(homes.withColumn("own", F.row_number().over(own)).where(F.col("own") <= n)
                        .withColumn("rank", F.dense_rank().over(first)).where(F.col("rank") <= n + 1)
                        .drop("own", "rank")).checkpoint()
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("size")
    smallest = known.groupBy(*KIND, *CUBE).count()
    above = [F.expr(f"shiftright({c}, size)").alias(f"{c}_") for c in CUBE]
    every = smallest.select("*", sizes).select("*", *above)
    full = (every.groupBy(*KIND, "size", "x_", "y_", "z_").agg(F.sum("count").alias("n"))
            .where(F.col("n") > n).drop("n"))
    start = (every.join(full.hint("merge"), [*KIND, "size", "x_", "y_", "z_"])
             .groupBy(*KIND, *CUBE).agg(F.min("size").alias("size")))
    left = (_with_cubes(homes.select("id", *PLACE).distinct()).join(start.hint("merge"), [*KIND, *CUBE], "left")
            .withColumn("size", F.coalesce("size", F.lit(SIZES - 1))).checkpoint())

    around = F.explode(F.array(*[F.array(*map(F.lit, o)) for o in itertools.product((-1, 0, 1), repeat=3)]))
    cube = [*KIND, "size", "x_", "y_", "z_"]
    of = ["id", *PLACE]
    best = Window.partitionBy(*of).orderBy("km", "near_id", "near_price")
    found = []
    while True:
        used = [r[0] for r in left.select("size").distinct().collect()]  # at most SIZES numbers
        if not used:
            break
        asked = left.select(*of, "size", *CUBE, around.alias("o")).select(
            *of, "size", *[(F.expr(f"shiftright({c}, size)") + F.col("o")[k]).alias(f"{c}_")
                           for k, c in enumerate(CUBE)])
        near = known.select(*KIND, F.col("id").alias("near_id"), F.col("price").alias("near_price"),
                            F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *CUBE,
                            F.explode(F.array(*map(F.lit, used))).alias("size")).select("*", *above).drop(*CUBE)
        km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        side = SIDE * F.pow(F.lit(2.0), "size")
        # Homes further away settle nothing. Most of the pairs are such, so they go before the sort by distance.
        reached = (F.col("size") == SIZES - 1) | (2 * F.sin(km / (2 * EARTH_RADIUS_KM)) < side * (1 - 1e-9))
        nearest = (asked.join(near.hint("merge"), cube).where("near_id <> id").where(reached).withColumn("km", km)
                   .select(*of, "size", "km", "near_id", "near_price")
                   .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).checkpoint())
        done = (nearest.groupBy(*of, "size").agg(F.count("*").alias("n"))
                .where((F.col("size") == SIZES - 1) | (F.col("n") == n)).select(*of).hint("merge"))
        found.append(nearest.join(done, of, "left_semi").drop("size", "rank"))
        left = (left.where(F.col("size") < SIZES - 1).join(done, of, "left_anti")
                .withColumn("size", F.col("size") + 1).checkpoint())
    if not found:
        return homes.select(*of, F.lit(0.0).alias("km"), F.col("id").alias("near_id"), F.col("price").alias("near_price"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def comparable_home_prices(latest: DataFrame) -> DataFrame:
    """Every home with the number, median price and greatest distance of its comparable ones: the ten
    nearest with another id, the same room type and as many guests."""
    homes = homes_of(latest)
    of = ["id", *PLACE]
    near = nearest_homes(homes).groupBy(*of).agg(
        F.count("*").alias("comparables"), F.median("near_price").alias("median_price"),
        F.max("km").alias("farthest_km"))
    return homes.join(near.hint("merge"), of, "left").select(
        *of, "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "median_price", "farthest_km")


def comparable_home_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    return comparable_home_prices(feeds.listing_latest(spark, folder))


_KM = ("2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + "
       "cos(radians(a.latitude)) * cos(radians(b.latitude)) * "
       "pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))")
# Compares all homes of one kind with each other, so it is for small tables.
COMPARABLE_HOME_PRICES_SQL = f"""
WITH t AS (SELECT id, {S.dbl('latitude')} AS latitude, {S.dbl('longitude')} AS longitude, room_type,
                  {S.whole('accommodates')} AS accommodates, {S.dbl('price', '$,')} AS price FROM listing_latest),
h AS (SELECT DISTINCT * FROM t WHERE price > 0 AND id IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND room_type IS NOT NULL AND accommodates IS NOT NULL),
p AS (SELECT a.*, b.price AS other, {_KM} AS km, row_number() OVER (
        PARTITION BY a.id, a.latitude, a.longitude, a.room_type, a.accommodates, a.price
        ORDER BY {_KM}, b.id, b.price) AS rank
      FROM h a JOIN h b ON a.id <> b.id AND a.room_type = b.room_type AND a.accommodates = b.accommodates)
SELECT h.*, count(other) AS comparables, median(other) AS median_price, max(km) AS farthest_km
FROM h LEFT JOIN (SELECT * FROM p WHERE rank <= 10) p USING (id, latitude, longitude, room_type, accommodates, price)
GROUP BY ALL"""
