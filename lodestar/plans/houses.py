"""Property listings: profiling, consistency rules, statistics, encodings and imputation.

``houses`` has one row per listing with a valuation label (``zestimate``);
descriptive columns are sometimes NULL and addresses repeat when a
property is listed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import month_of_text_date, standardize_dates
from lodestar.models import evaluation as ev
from lodestar.models import features as fe
from lodestar.models import imputation as imp
from lodestar.operators import aggregates as agg
from lodestar.operators.filters import find_rule_violations, trim_extremes as _trim
from lodestar.operators.quantiles import exact_quantiles
from lodestar.sources.tables import read_table

NUMERIC = ["bathrooms", "bedrooms", "finishedsqft", "totalrooms", "yearbuilt", "lastsoldprice"]


def _houses(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "houses", cols)


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "double"]


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Listings breaking a cross-column rule: rooms exceed the total, or one coordinate missing."""
    h = _houses(spark, root, ["house_id", "bedrooms", "bathrooms", "totalrooms", "latitude", "longitude"])
    rules = {
        "rooms": F.coalesce(F.col("bedrooms") + F.col("bathrooms") > F.col("totalrooms"), F.lit(False)),
        "coordinates": F.col("latitude").isNull() != F.col("longitude").isNull(),
    }
    return find_rule_violations(h, "house_id", rules)


RULE_VIOLATIONS_SQL = """
SELECT house_id, 'rooms' AS rule FROM houses WHERE bedrooms + bathrooms > totalrooms
UNION ALL
SELECT house_id, 'coordinates' FROM houses WHERE (latitude IS NULL) <> (longitude IS NULL)
"""


def trim_extremes(spark: SparkSession, root: str, sqft_limit: float = 20000, price_limit: float = 20000000) -> DataFrame:
    """Listings strictly under the size and price limits, or missing those values."""
    h = _houses(spark, root, ["house_id", "finishedsqft", "lastsoldprice"])
    return _trim(h, {"finishedsqft": sqft_limit, "lastsoldprice": price_limit}).select("house_id")


TRIM_EXTREMES_SQL = """
SELECT house_id FROM houses
WHERE (finishedsqft IS NULL OR finishedsqft < 20000) AND (lastsoldprice IS NULL OR lastsoldprice < 20000000)
"""


def sale_month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and sample deviation of sale prices per calendar month of sale."""
    h = _houses(spark, root, ["lastsolddate", "lastsoldprice"])
    h = h.withColumn("__m", month_of_text_date(F.col("lastsolddate"))).filter(
        F.col("__m").isNotNull() & F.col("lastsoldprice").isNotNull()
    )
    return agg.seasonal_profile(h, F.col("__m"), "lastsoldprice")


SALE_MONTH_PROFILE_SQL = """
SELECT CAST(month(try_strptime(lastsolddate, '%m/%d/%Y')) AS INTEGER) AS month, count(lastsoldprice) AS n,
       avg(lastsoldprice) AS mean_price, stddev_samp(lastsoldprice) AS sd_price
FROM houses WHERE try_strptime(lastsolddate, '%m/%d/%Y') IS NOT NULL AND lastsoldprice IS NOT NULL GROUP BY 1
"""

CORRELATED = ["bathrooms", "bedrooms", "finishedsqft", "totalrooms", "yearbuilt", "lastsoldprice", "zestimate"]


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation and sample covariance for every ordered pair of numeric columns."""
    return agg.correlation_matrix(_houses(spark, root, CORRELATED), CORRELATED)


def _correlation_sql() -> str:
    parts = []
    for a in CORRELATED:
        for b in CORRELATED:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {both}) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR stddev_pop({a}) FILTER (WHERE {both}) = 0 "
                f"OR stddev_pop({b}) FILTER (WHERE {both}) = 0 THEN NULL "
                f"ELSE {'1.0' if a == b else f'corr({a}, {b}) FILTER (WHERE {both})'} END AS corr, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 THEN NULL ELSE covar_samp({a}, {b}) FILTER (WHERE {both}) END AS covar "
                f"FROM houses"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def iqr_outliers(spark: SparkSession, root: str, whisker: float = 1.5) -> DataFrame:
    """Listings whose floor area lies beyond ``whisker`` interquartile ranges of the quartiles.

    The quartiles are computed once (distributed exact quantiles) and
    compared as scalar subqueries, so the filter is a plain predicate.
    """
    h = _houses(spark, root, ["house_id", "finishedsqft"])
    q = exact_quantiles(h, "finishedsqft", [0.25, 0.75])
    q1 = q.select("q_0").scalar()
    q3 = q.select("q_1").scalar()
    iqr = q3 - q1
    return h.filter((F.col("finishedsqft") < q1 - whisker * iqr) | (F.col("finishedsqft") > q3 + whisker * iqr))


IQR_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(finishedsqft, 0.25) AS q1, quantile_cont(finishedsqft, 0.75) AS q3 FROM houses)
SELECT house_id, finishedsqft FROM houses, q
WHERE finishedsqft < q1 - 1.5 * (q3 - q1) OR finishedsqft > q3 + 1.5 * (q3 - q1)
"""


def price_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of sale prices, empty bins included."""
    return agg.histogram(_houses(spark, root, ["lastsoldprice"]), "lastsoldprice", bins)


PRICE_HISTOGRAM_SQL = """
WITH b AS (SELECT min(lastsoldprice) AS lo, max(lastsoldprice) AS hi FROM houses),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i), b WHERE lo IS NOT NULL AND (hi > lo OR i = 1)),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((lastsoldprice - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin,
             count(*) AS n
      FROM houses, b WHERE lastsoldprice IS NOT NULL GROUP BY 1)
SELECT bins.bin, CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * ((hi - lo) / 10) END AS lower,
       CASE WHEN bins.bin = 10 OR hi = lo THEN hi ELSE lo + bins.bin * ((hi - lo) / 10) END AS upper,
       coalesce(c.n, 0) AS n
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin
"""


def standardize_houses(spark: SparkSession, root: str, ddof: int = 0) -> DataFrame:
    """Z-scores of bedrooms, bathrooms and floor area from whole-table statistics."""
    cols = ["bedrooms", "bathrooms", "finishedsqft"]
    h = _houses(spark, root, ["house_id"] + cols)
    return fe.standardize(h, cols, ddof, suffix="_z").select("house_id", *[f"{c}_z" for c in cols])


STANDARDIZE_HOUSES_SQL = """
WITH s AS (SELECT avg(bedrooms) AS m1, stddev_pop(bedrooms) AS s1, avg(bathrooms) AS m2, stddev_pop(bathrooms) AS s2,
                  avg(finishedsqft) AS m3, stddev_pop(finishedsqft) AS s3 FROM houses)
SELECT house_id, CASE WHEN s1 = 0 THEN NULL ELSE (bedrooms - m1) / s1 END AS bedrooms_z,
       CASE WHEN s2 = 0 THEN NULL ELSE (bathrooms - m2) / s2 END AS bathrooms_z,
       CASE WHEN s3 = 0 THEN NULL ELSE (finishedsqft - m3) / s3 END AS finishedsqft_z
FROM houses, s
"""


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 terms of bedrooms and bathrooms with a constant."""
    h = _houses(spark, root, ["house_id", "bedrooms", "bathrooms"])
    return h.select("house_id", *fe.polynomial_terms("bedrooms", "bathrooms", bias=True))


POLYNOMIAL_FEATURES_SQL = """
SELECT house_id, 1.0 AS bias, bedrooms, bathrooms, bedrooms * bedrooms AS bedrooms_sq,
       bedrooms * bathrooms AS bedrooms_bathrooms, bathrooms * bathrooms AS bathrooms_sq FROM houses
"""


def one_hot_usecode(spark: SparkSession, root: str, max_levels: int = 30) -> DataFrame:
    """Property use as one flag per level (long table); skipped beyond ``max_levels`` levels."""
    h = _houses(spark, root, ["house_id", "usecode"])
    levels = fe.fit_vocabulary(h, "usecode", max_levels)
    if levels is None:
        return h.select(F.col("house_id"), F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("int").alias("flag")).limit(0)
    return fe.one_hot_long(h, "house_id", "usecode", levels)


ONE_HOT_USECODE_SQL = """
SELECT h.house_id, 'usecode_' || l.usecode AS column_name, CAST(coalesce(h.usecode = l.usecode, false) AS INTEGER) AS flag
FROM houses h CROSS JOIN (SELECT DISTINCT usecode FROM houses WHERE usecode IS NOT NULL) l
"""


def label_encode_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood names to integer codes in code-point order; NULL stays NULL."""
    h = _houses(spark, root, ["house_id", "neighborhood"])
    return fe.label_encode(h, "neighborhood", "code").select("house_id", "neighborhood", "code")


LABEL_ENCODE_NEIGHBORHOOD_SQL = """
SELECT h.house_id, h.neighborhood, c.code FROM houses h LEFT JOIN (
  SELECT neighborhood, CAST(row_number() OVER (ORDER BY neighborhood COLLATE C) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT neighborhood FROM houses WHERE neighborhood IS NOT NULL)) c ON h.neighborhood = c.neighborhood
"""


def profile_houses(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and non-null count of every listing column, in table order."""
    return agg.profile_schema(_houses(spark, root))


def describe_houses(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of every double column."""
    h = _houses(spark, root)
    return agg.describe_table(h, _double_columns(h))


def _describe_sql() -> str:
    cols = ["bathrooms", "bedrooms", "finishedsqft", "totalrooms", "yearbuilt", "lastsoldprice", "latitude", "longitude", "zestimate"]
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
        f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM houses"
        for c in cols
    )


DESCRIBE_HOUSES_SQL = _describe_sql()


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing numeric listing values with each column's interpolated median."""
    h = _houses(spark, root, ["house_id"] + NUMERIC)
    return imp.impute_statistic(h, NUMERIC, "median")


IMPUTE_MEDIAN_SQL = "SELECT house_id, " + ", ".join(
    f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM houses)) AS {c}" for c in NUMERIC
) + " FROM houses"


def impute_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Flag missing rooms values, then fill them with zero."""
    cols = ["bathrooms", "bedrooms", "totalrooms"]
    h = _houses(spark, root, ["house_id"] + cols)
    return imp.impute_indicator(h, cols).select("house_id", *cols, *[f"ind_{c}" for c in cols])


IMPUTE_INDICATOR_SQL = """
SELECT house_id, coalesce(bathrooms, 0) AS bathrooms, coalesce(bedrooms, 0) AS bedrooms, coalesce(totalrooms, 0) AS totalrooms,
       CAST(bathrooms IS NULL AS INTEGER) AS ind_bathrooms, CAST(bedrooms IS NULL AS INTEGER) AS ind_bedrooms,
       CAST(totalrooms IS NULL AS INTEGER) AS ind_totalrooms FROM houses
"""


def impute_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Fill floor area and year built with the median of the same neighbourhood."""
    h = _houses(spark, root, ["house_id", "neighborhood", "finishedsqft", "yearbuilt"])
    return imp.impute_by_group(h, ["neighborhood"], ["finishedsqft", "yearbuilt"]).select("house_id", "finishedsqft", "yearbuilt")


IMPUTE_BY_NEIGHBORHOOD_SQL = """
SELECT h.house_id, coalesce(h.finishedsqft, m.f) AS finishedsqft, coalesce(h.yearbuilt, m.y) AS yearbuilt
FROM houses h LEFT JOIN (SELECT neighborhood, quantile_cont(finishedsqft, 0.5) AS f, quantile_cont(yearbuilt, 0.5) AS y
                         FROM houses WHERE neighborhood IS NOT NULL GROUP BY neighborhood) m ON h.neighborhood = m.neighborhood
"""


def impute_from_donor(spark: SparkSession, root: str) -> DataFrame:
    """Copy both coordinates from the complete listing of the same address with the smallest id."""
    h = _houses(spark, root, ["house_id", "z_address", "latitude", "longitude"])
    return imp.impute_from_donor(h, "z_address", ["latitude", "longitude"], "house_id").select("house_id", "latitude", "longitude")


IMPUTE_FROM_DONOR_SQL = """
SELECT h.house_id,
       CASE WHEN (h.latitude IS NULL OR h.longitude IS NULL) AND d.z_address IS NOT NULL THEN d.lat ELSE h.latitude END AS latitude,
       CASE WHEN (h.latitude IS NULL OR h.longitude IS NULL) AND d.z_address IS NOT NULL THEN d.lon ELSE h.longitude END AS longitude
FROM houses h LEFT JOIN (
  SELECT z_address, arg_min(latitude, house_id) AS lat, arg_min(longitude, house_id) AS lon FROM houses
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY z_address) d ON h.z_address = d.z_address
"""


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the stored sale price as a prediction of the valuation."""
    h = _houses(spark, root, ["zestimate", "lastsoldprice"])
    return ev.regression_report(h, "zestimate", "lastsoldprice")


REGRESSION_REPORT_SQL = """
SELECT count(*) AS n, avg(abs(lastsoldprice - zestimate)) AS mae, avg((lastsoldprice - zestimate) ^ 2) AS mse,
       sqrt(avg((lastsoldprice - zestimate) ^ 2)) AS rmse,
       CASE WHEN var_pop(zestimate) * count(*) > 0 THEN 1 - sum((lastsoldprice - zestimate) ^ 2) / (var_pop(zestimate) * count(*)) END AS r2
FROM houses WHERE zestimate IS NOT NULL AND lastsoldprice IS NOT NULL
"""


def usecode_value_counts(spark: SparkSession, root: str, dropna: bool = False) -> DataFrame:
    """Frequencies and shares of property use codes, largest first."""
    return agg.value_counts(_houses(spark, root, ["usecode"]), "usecode", dropna=dropna)


USECODE_VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, usecode ASC NULLS LAST) AS INTEGER) AS rank, usecode, n,
       n / sum(n) OVER () AS share
FROM (SELECT usecode, count(*) AS n FROM houses GROUP BY usecode)
"""


USE_COLUMNS = {"SingleFamily": "single_family", "Condominium": "condominium", "Townhouse": "townhouse"}


def neighborhood_price_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean valuation per neighbourhood and property use, to compare areas with one another."""
    houses = _houses(spark, root, ["neighborhood", "usecode", "zestimate"]).where("neighborhood is not null")
    return agg.pivot_means(houses, "neighborhood", "usecode", USE_COLUMNS, "zestimate", "all_uses")


NEIGHBORHOOD_PRICE_GRID_SQL = """
SELECT neighborhood, avg(zestimate) FILTER (usecode = 'SingleFamily') AS single_family,
       avg(zestimate) FILTER (usecode = 'Condominium') AS condominium,
       avg(zestimate) FILTER (usecode = 'Townhouse') AS townhouse, avg(zestimate) AS all_uses
FROM houses WHERE neighborhood IS NOT NULL GROUP BY neighborhood
"""


def address_coordinate_sets(spark: SparkSession, root: str) -> DataFrame:
    """Addresses listed without coordinates: also with them ('both') or never ('missing_only').

    A is a semi-join key set and B minus A an anti-join, both on distinct
    addresses, so each listing is shuffled once by address.
    """
    h = _houses(spark, root, ["z_address", "latitude", "longitude"])
    complete = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    a = h.filter(complete).select("z_address").distinct().withColumn("__in_a", F.lit(True))
    b = h.filter(~complete).select("z_address").distinct()
    return b.join(a, "z_address", "left").select(
        "z_address", F.when(F.col("__in_a"), F.lit("both")).otherwise(F.lit("missing_only")).alias("status")
    )


ADDRESS_COORDINATE_SETS_SQL = """
SELECT b.z_address, CASE WHEN a.z_address IS NOT NULL THEN 'both' ELSE 'missing_only' END AS status
FROM (SELECT DISTINCT z_address FROM houses WHERE latitude IS NULL OR longitude IS NULL) b
LEFT JOIN (SELECT DISTINCT z_address FROM houses WHERE latitude IS NOT NULL AND longitude IS NOT NULL) a
ON a.z_address = b.z_address
"""


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sale dates read from mixed formats, with impossible dates flagged rather than failing."""
    h = _houses(spark, root, ["house_id", "lastsolddate"])
    date, status = standardize_dates(F.col("lastsolddate"))
    return h.select("house_id", date.alias("sold_date"), status.alias("status"))


def evaluate_imputation(spark: SparkSession, root: str, modulus: int = 20, remainder: int = 1) -> DataFrame:
    """Hide a tenth of the known floor areas, refill them by several methods and score each.

    The hidden cells are chosen by ``house_id % modulus == remainder``; the
    mean and neighbourhood-median fills are fitted on the masked table only.
    """
    h = _houses(spark, root, ["house_id", "neighborhood", "finishedsqft"])
    hidden = (F.col("house_id") % modulus == remainder) & F.col("finishedsqft").isNotNull()
    masked = h.withColumn("truth", F.when(hidden, F.col("finishedsqft"))).withColumn(
        "finishedsqft", F.when(hidden, F.lit(None).cast("double")).otherwise(F.col("finishedsqft"))
    )
    by_mean = imp.impute_statistic(masked, ["finishedsqft"], "mean").withColumn("method", F.lit("mean"))
    by_group = imp.impute_by_group(masked, ["neighborhood"], ["finishedsqft"]).withColumn("method", F.lit("neighborhood_median"))
    scored = by_mean.unionByName(by_group).filter(F.col("truth").isNotNull() & F.col("finishedsqft").isNotNull())
    err = F.abs(F.col("finishedsqft") - F.col("truth"))
    return scored.groupBy("method").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.stddev_pop(err).alias("sd_abs_error")
    )


EVALUATE_IMPUTATION_SQL = """
WITH m AS (SELECT house_id, neighborhood, finishedsqft AS truth,
                  CASE WHEN house_id % 20 = 1 AND finishedsqft IS NOT NULL THEN NULL ELSE finishedsqft END AS f,
                  house_id % 20 = 1 AND finishedsqft IS NOT NULL AS hidden FROM houses),
mean_fill AS (SELECT 'mean' AS method, truth, (SELECT avg(f) FROM m) AS guess FROM m WHERE hidden),
med AS (SELECT neighborhood, quantile_cont(f, 0.5) AS g FROM m WHERE neighborhood IS NOT NULL GROUP BY neighborhood),
nb_fill AS (SELECT 'neighborhood_median' AS method, truth, med.g AS guess FROM m LEFT JOIN med ON m.neighborhood = med.neighborhood WHERE hidden),
allf AS (SELECT * FROM mean_fill UNION ALL SELECT * FROM nb_fill)
SELECT method, count(*) AS n, avg(abs(guess - truth)) AS mae, stddev_pop(abs(guess - truth)) AS sd_abs_error
FROM allf WHERE guess IS NOT NULL GROUP BY method
"""


def cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of neighbourhood (truth) and zip code (clusters): ARI, AMI, homogeneity, completeness, V."""
    from lodestar.models.clustering import cluster_agreement as _agree

    h = _houses(spark, root, ["neighborhood", "zipcode"]).filter(F.col("neighborhood").isNotNull() & F.col("zipcode").isNotNull())
    return _agree(h, "neighborhood", "zipcode")



PREPARED_NUMERIC = ["bathrooms", "bedrooms", "finishedsqft", "totalrooms", "yearbuilt"]


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Training and test listings in one numeric layout, fitted on training rows only.

    Training rows are house_id % 10 < 7. Numeric columns get a missing flag
    ``ind_<col>``, are filled with the training median and z-scored with the
    training mean and population deviation of the filled values; use codes
    (NULL as 'other') become one flag per training level, so levels seen
    only in the test rows give all-zero flags. Output is long: one row per
    (house, feature).
    """
    h = _houses(spark, root, ["house_id", "usecode"] + PREPARED_NUMERIC)
    h = h.withColumn("split", F.when(F.col("house_id") % 10 < 7, "train").otherwise("test"))
    h = h.withColumn("usecode", F.coalesce(F.col("usecode"), F.lit("other")))
    train = h.filter(F.col("split") == "train")
    medians = imp.column_statistics(train, PREPARED_NUMERIC, "median")
    filled = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in PREPARED_NUMERIC}
    flags = {f"ind_{c}": F.col(c).isNull().cast("double") for c in PREPARED_NUMERIC}
    h = h.withColumns(flags).withColumns(filled)
    scale = fe.fit_standardizer(h.filter(F.col("split") == "train"), PREPARED_NUMERIC, ddof=0)
    z = {c: (F.col(c) - F.lit(scale[c][0])) / F.lit(scale[c][1]) if scale[c][1] else F.lit(None).cast("double") for c in PREPARED_NUMERIC}
    h = h.withColumns(z)
    levels = fe.fit_vocabulary(train, "usecode")
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in PREPARED_NUMERIC]
    items += [F.struct(F.lit(f"ind_{c}").alias("feature"), F.col(f"ind_{c}").alias("value")) for c in PREPARED_NUMERIC]
    items += [
        F.struct(F.lit(f"usecode_{lv}").alias("feature"), (F.col("usecode") == F.lit(lv)).cast("double").alias("value")) for lv in levels
    ]
    return h.select("house_id", "split", F.explode(F.array(*items)).alias("f")).select("house_id", "split", "f.feature", "f.value")


def _prepare_features_sql() -> str:
    num = PREPARED_NUMERIC
    med = ", ".join(f"quantile_cont({c}, 0.5) AS med_{c}" for c in num)
    filled = ", ".join(f"coalesce(h.{c}, m.med_{c}) AS {c}, CAST(h.{c} IS NULL AS DOUBLE) AS ind_{c}" for c in num)
    stats = ", ".join(f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in num)
    parts = [f"SELECT house_id, split, '{c}' AS feature, ({c} - mu_{c}) / sd_{c} AS value FROM f, s" for c in num]
    parts += [f"SELECT house_id, split, 'ind_{c}', ind_{c} FROM f" for c in num]
    parts.append(
        "SELECT f.house_id, f.split, 'usecode_' || l.usecode, CAST(f.usecode = l.usecode AS DOUBLE) FROM f CROSS JOIN "
        "(SELECT DISTINCT usecode FROM f WHERE split = 'train') l"
    )
    return (
        "WITH h AS (SELECT house_id, coalesce(usecode, 'other') AS usecode, "
        + ", ".join(num)
        + ", CASE WHEN house_id % 10 < 7 THEN 'train' ELSE 'test' END AS split FROM houses), "
        + f"m AS (SELECT {med} FROM h WHERE split = 'train'), "
        + f"f AS (SELECT h.house_id, h.split, h.usecode, {filled} FROM h, m), "
        + f"s AS (SELECT {stats} FROM f WHERE split = 'train') "
        + "\nUNION ALL\n".join(parts)
    )


PREPARE_FEATURES_SQL = _prepare_features_sql()
