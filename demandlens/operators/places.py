"""Requests compared by where they were made.

Points are placed on a sphere and dealt into cubes.  Points closer than half a cube's side
lie in the same or a neighbouring cube, so a search by distance becomes a join on cubes, at
any latitude and across the date line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.requests import valid_requests
from demandlens.session import workspace_root

EARTH_METRES = 6_371_000.0
REPEAT_DAYS = 30
REPEAT_METRES = 250.0
FIRST_SEARCH_METRES = 1_000.0


def has_place() -> Column:
    """Both coordinates are finite numbers."""
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return finite("longitude") & finite("latitude")


def great_circle(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance in metres on a sphere of the earth's mean radius."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _position() -> list[Column]:
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return [EARTH_METRES * v for v in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _cube(side: float) -> Column:
    return F.struct(*[F.floor(v / side).alias(f"c{k}") for k, v in enumerate(_position())])


def _cubes_within(metres: float, side: float) -> Column:
    """Every cube that a point within ``metres`` can lie in."""
    axes = [F.sequence(F.floor((v - metres) / side), F.floor((v + metres) / side)) for v in _position()]
    return F.flatten(F.transform(axes[0], lambda a: F.flatten(F.transform(axes[1], lambda b: F.transform(
        axes[2], lambda c: F.struct(a.alias("c0"), b.alias("c1"), c.alias("c2")))))))


def repeat_requests(requests: DataFrame, days: int = REPEAT_DAYS, metres: float = REPEAT_METRES) -> DataFrame:
    """Per service, how many closed requests another one nearby followed within ``days``.

    ``requests`` hold each request once.  A request ends when it is closed, though not
    before it was made.  Counted are those that ended ``days`` or more before the latest
    request of the table, since later ones may still be followed.
    """
    latest = requests.agg(F.max("requested_date")).scalar()
    span = F.make_dt_interval(F.lit(days))
    rows = valid_requests(requests).filter(F.col("service_name").isNotNull() & has_place()).select(
        "service_request_id", "service_name", "requested_date", "closed_date", "longitude", "latitude")
    ended = rows.filter("closed_date IS NOT NULL").withColumn("end", F.greatest("closed_date", "requested_date")).withColumn(
        "_latest", latest).filter(F.col("end") <= F.col("_latest") - span)
    # The later requests are the narrower rows, so they are the ones dealt to several cells.  A cell's hash
    # will do for its number: requests that meet by chance are told apart by time and distance.
    period = lambda time: F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / (2 * days))
    cell = lambda cube, number: F.xxhash64(cube, number).alias("cell")
    side = 4 * metres
    searching = ended.select("service_request_id", "service_name", "end", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
                             cell(_cube(side), period(F.col("end")))).alias("a")
    requested = F.col("requested_date")
    cells = F.flatten(F.transform(_cubes_within(metres, side), lambda cube: F.transform(
        F.sequence(period(requested - span), period(requested)), lambda number: cell(cube, number))))
    later = rows.select("service_name", "requested_date", "longitude", "latitude", F.explode(cells).alias("cell")).alias("b")
    follows = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("service_name", "cell")] + [
        F.col("b.requested_date") > F.col("a.end"), F.col("b.requested_date") <= F.col("a.end") + span,
        great_circle(F.col("a.lon"), F.col("a.lat"), F.col("b.longitude"), F.col("b.latitude")) <= metres]
    followed = searching.join(later, reduce(lambda x, y: x & y, follows), "left_semi").select("service_name", "service_request_id").distinct()
    closed = ended.groupBy("service_name").agg(F.count(F.lit(1)).alias("closed"))
    counts = followed.groupBy("service_name").agg(F.count(F.lit(1)).alias("followed"))
    joined = closed.join(counts, "service_name", "left").fillna(0, ["followed"])
    return joined.withColumn("followed_share", F.col("followed") / F.col("closed"))


def nearest(points: DataFrame, centres: DataFrame, id_column: str, code_column: str) -> DataFrame:
    """The nearest centre of each point, ties to the smaller code: ``id_column`` and ``code_column``.

    Searches the cubes around each point.  A centre found within the cubes' side is the
    nearest one; points without one go on with cubes of twice the side.
    """
    workspace_root(points.sparkSession)
    side, found = FIRST_SEARCH_METRES, []
    waiting = points.select(id_column, "longitude", "latitude").checkpoint()
    there = centres.select(code_column, F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "longitude", "latitude").checkpoint()
    while not there.isEmpty() and not waiting.isEmpty():
        asking = waiting.withColumn("cube", F.explode(_cubes_within(side, 2 * side)))
        offered = there.select(code_column, "lon", "lat", _cube(2 * side).alias("cube"))
        metres = great_circle(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
        best = asking.join(offered, "cube").groupBy(id_column).agg(F.min(F.struct(metres.alias("metres"), code_column)).alias("best"))
        near = best.filter((F.col("best.metres") <= side) | F.lit(side > 2 * EARTH_METRES)).select(id_column, f"best.{code_column}").checkpoint()
        found.append(near)
        waiting = waiting.join(near, id_column, "left_anti").checkpoint()
        side *= 2
    none = points.select(id_column, F.lit(None).cast("string").alias(code_column)).limit(0)
    return reduce(DataFrame.unionByName, found, none)


def recover_communities(requests: DataFrame) -> DataFrame:
    """A community code for each valid request without one, by its community's name or else by place.

    ``requests`` hold each request once.  A name that requests with a code give to one code
    only decides (``basis`` is ``name``).  Otherwise the code with the nearest centre is
    taken, among the codes of that name or, without a known name, among all (``place``).  Without
    coordinates or a centre the code stays null (``none``).
    """
    plain = F.nullif(F.lower(F.trim("comm_name")), F.lit(""))
    rows = valid_requests(requests).select("service_request_id", "comm_code", plain.alias("name"), "longitude", "latitude")
    taught = rows.filter("comm_code IS NOT NULL")
    bearers = taught.filter("name IS NOT NULL").select("name", "comm_code").distinct()
    names = bearers.groupBy("name").agg(F.count(F.lit(1)).alias("codes"), F.min("comm_code").alias("only"))
    centres = taught.filter(has_place()).groupBy("comm_code").agg(F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude"))
    asking = rows.filter("comm_code IS NULL").drop("comm_code").join(names, "name", "left").checkpoint()
    certain = asking.filter("codes = 1").select("service_request_id", F.col("only").alias("comm_code"), F.lit("name").alias("basis"))
    unsure = asking.filter("codes IS NULL OR codes > 1")
    placed = unsure.filter(has_place())
    shared = placed.filter("codes > 1").join(bearers, "name").join(
        centres.select("comm_code", F.col("longitude").alias("lon"), F.col("latitude").alias("lat")), "comm_code")
    metres = great_circle(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
    by_name = shared.groupBy("service_request_id").agg(F.min(F.struct(metres.alias("metres"), "comm_code")).alias("best")).select(
        "service_request_id", "best.comm_code")
    anywhere = nearest(placed.filter("codes IS NULL"), centres, "service_request_id", "comm_code")
    located = unsure.select("service_request_id").join(by_name.unionByName(anywhere), "service_request_id", "left")
    return certain.unionByName(located.select(
        "service_request_id", "comm_code", F.when(F.col("comm_code").isNull(), "none").otherwise("place").alias("basis")))


# Reference SQL (DuckDB) over the landed tables, used by the tests.
_VALID = """SELECT DISTINCT service_request_id, requested_date, closed_date, service_name, comm_code, comm_name, longitude, latitude
  FROM service_requests WHERE status_description IS NOT NULL AND NOT starts_with(status_description, 'Duplicate')
    AND status_description <> 'TO BE DELETED'"""
_METRES = """2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

REPEAT_REQUESTS_SQL = f"""
WITH r AS (SELECT * FROM ({_VALID}) WHERE service_name IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)),
a AS (SELECT *, greatest(closed_date, requested_date) AS ends FROM r WHERE closed_date IS NOT NULL
        AND greatest(closed_date, requested_date) <= (SELECT max(requested_date) FROM service_requests) - INTERVAL 30 DAY),
f AS (SELECT *, EXISTS (SELECT 1 FROM r b WHERE b.service_name = a.service_name AND b.requested_date > a.ends
        AND b.requested_date <= a.ends + INTERVAL 30 DAY AND {_METRES} <= 250) AS followed FROM a)
SELECT service_name, count(*)::BIGINT AS closed, count(*) FILTER (WHERE followed)::BIGINT AS followed,
       count(*) FILTER (WHERE followed) / count(*) AS followed_share
FROM f GROUP BY service_name
"""

RECOVER_COMMUNITIES_SQL = f"""
WITH r AS (SELECT service_request_id, comm_code, nullif(lower(trim(comm_name)), '') AS name, longitude, latitude FROM ({_VALID})),
n AS (SELECT DISTINCT name, comm_code FROM r WHERE comm_code IS NOT NULL AND name IS NOT NULL),
k AS (SELECT name, count(*) AS codes, min(comm_code) AS only_code FROM n GROUP BY name),
b AS (SELECT comm_code, avg(longitude) AS longitude, avg(latitude) AS latitude FROM r
      WHERE comm_code IS NOT NULL AND isfinite(longitude) AND isfinite(latitude) GROUP BY comm_code),
a AS (SELECT r.*, k.codes, k.only_code FROM r LEFT JOIN k USING (name) WHERE comm_code IS NULL),
d AS (SELECT a.service_request_id, b.comm_code, row_number() OVER (PARTITION BY a.service_request_id ORDER BY {_METRES}, b.comm_code) AS place
      FROM a, b WHERE isfinite(a.longitude) AND isfinite(a.latitude)
        AND (a.codes IS NULL OR EXISTS (SELECT 1 FROM n WHERE n.name = a.name AND n.comm_code = b.comm_code)))
SELECT a.service_request_id, CASE WHEN a.codes = 1 THEN a.only_code ELSE d.comm_code END AS comm_code,
       CASE WHEN a.codes = 1 THEN 'name' WHEN d.comm_code IS NULL THEN 'none' ELSE 'place' END AS basis
FROM a LEFT JOIN d ON d.service_request_id = a.service_request_id AND d.place = 1
"""
