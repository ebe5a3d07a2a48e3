"""Clustering, model-based imputation and outlier scoring of listings.

These jobs have no single exact answer; each states its method, fits on
distributed data with MLlib or aggregation passes, and returns one row per
listing (or per cluster size) so results can be checked by their laws.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.models import supervised as sv
from lodestar.models.features import fit_vocabulary
from lodestar.models.isolation import isolation_forest_scores
from lodestar.models.linear import complete_rows
from lodestar.session import cut_lineage
from lodestar.sources.tables import read_table

COORDS = ["latitude", "longitude"]


def _houses(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "houses", cols)


def _kmeans(k: int, seed: int = 42, features: str = "features") -> KMeans:
    return KMeans(k=k, seed=seed, featuresCol=features, initMode="k-means||", maxIter=50, tol=1e-6)


def location_kmeans(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """k-means of listing coordinates fitted on training rows (id % 10 < 7), assigning every listing.

    One row per listing with coordinates: its cluster, the cluster centre
    and the model's training inertia (sum of squared distances).
    """
    h = complete_rows(_houses(spark, root, ["house_id"] + COORDS), COORDS)
    data = VectorAssembler(inputCols=COORDS, outputCol="features").transform(h)
    model = _kmeans(k).fit(data.filter(F.col("house_id") % 10 < 7))
    centres = model.clusterCenters()
    inertia = float(model.summary.trainingCost)
    lat = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("prediction") + 1)
    lon = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("prediction") + 1)
    return model.transform(data).select(
        "house_id", F.col("prediction").alias("cluster"), lat.alias("centre_lat"), lon.alias("centre_lon"), F.lit(inertia).alias("inertia")
    )


def choose_k(spark: SparkSession, root: str, ks: range = range(1, 11)) -> DataFrame:
    """Inertia for k = 1..10 and the elbow choice minimising (I(k+1) - I(k)) / (I(k) - I(k-1)).

    k = 1 is the total sum of squares around the mean (one aggregation);
    larger k come from MLlib k-means over the cached coordinates.
    """
    h = complete_rows(_houses(spark, root, COORDS), COORDS)
    data = VectorAssembler(inputCols=COORDS, outputCol="features").transform(h).cache()
    row = data.agg(*[(F.var_pop(c) * F.count(F.lit(1))).alias(c) for c in COORDS]).first()
    inertia = {1: float(sum(row[c] for c in COORDS))}
    for k in ks:
        if k > 1:
            inertia[k] = float(_kmeans(k).fit(data).summary.trainingCost)
    data.unpersist()
    ratios = {}
    for k in ks:
        if k - 1 in inertia and k + 1 in inertia and inertia[k - 1] != inertia[k]:
            ratios[k] = (inertia[k + 1] - inertia[k]) / (inertia[k] - inertia[k - 1])
    best = min(ratios, key=lambda k: (ratios[k], k)) if ratios else None
    rows = [(k, inertia[k], ratios.get(k), k == best) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double, elbow_ratio double, chosen boolean")


HIER_FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt"]


def hierarchical_clusters(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Divisive (bisecting k-means) clustering of standardised listing attributes into ``k`` groups."""
    h = complete_rows(_houses(spark, root, ["house_id"] + HIER_FEATURES), HIER_FEATURES)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=HIER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            BisectingKMeans(k=k, seed=42, featuresCol="features"),
        ]
    )
    return pipe.fit(h).transform(h).select("house_id", F.col("prediction").alias("cluster"))


def zone_enrichment(spark: SparkSession, root: str, zones: int = 25) -> DataFrame:
    """Each listing's location zone (k-means, 25 zones) and the zone's share of every use type.

    Zone shares are computed once per (zone, use) by aggregation, pivoted to
    one small row per zone (25 rows) and joined back to the listings.
    """
    h = complete_rows(_houses(spark, root, ["house_id", "usecode"] + COORDS), COORDS)
    data = VectorAssembler(inputCols=COORDS, outputCol="features").transform(h)
    model = _kmeans(zones).fit(data)
    zoned = model.transform(data).select("house_id", F.col("prediction").alias("zone"), F.coalesce("usecode", F.lit("unknown")).alias("usecode"))
    levels = fit_vocabulary(zoned, "usecode")
    counts = zoned.groupBy("zone").pivot("usecode", levels).agg(F.count(F.lit(1))).fillna(0, subset=levels)
    total = sum(F.col(f"`{lv}`") for lv in levels)
    shares = counts.select("zone", *[(F.col(f"`{lv}`") / total).alias(f"share_{lv}") for lv in levels])
    return zoned.select("house_id", "zone").join(shares, "zone").select("house_id", "zone", *[f"share_{lv}" for lv in levels])


CLUSTER_FEATURES = ["bedrooms", "bathrooms", "totalrooms"]


def impute_by_cluster(spark: SparkSession, root: str, k: int = 8, target: str = "finishedsqft") -> DataFrame:
    """Fill missing floor area with the mean of its k-means cluster found on the room counts.

    Clusters come from standardised bedrooms, bathrooms and total rooms (rows
    complete in those); cluster means are averaged over known floor areas
    and joined back. Listings without complete room counts keep their value.
    """
    h = _houses(spark, root, ["house_id", target] + CLUSTER_FEATURES)
    rows = complete_rows(h, CLUSTER_FEATURES)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            _kmeans(max(k, 2)),
        ]
    )
    clustered = pipe.fit(rows).transform(rows).select("house_id", F.col("prediction").alias("cluster"))
    with_cluster = h.join(clustered, "house_id", "left")
    means = with_cluster.groupBy("cluster").agg(F.avg(target).alias("__m")).filter(F.col("cluster").isNotNull())
    out = with_cluster.join(means, "cluster", "left")
    filled = F.coalesce(F.col(target), F.col("__m"))
    return out.select("house_id", "cluster", filled.alias(target), (F.col(target).isNull() & F.col("__m").isNotNull()).cast("int").alias("is_imputed"))


FOREST_FEATURES = ["bedrooms", "bathrooms", "totalrooms", "yearbuilt"]


def impute_forest_iterative(spark: SparkSession, root: str, target: str = "finishedsqft", rounds: int = 10) -> DataFrame:
    """Start gaps at the column means, then ``rounds`` times refit a depth-5 forest on all rows.

    Each round fits a random-forest regressor of ``target`` on the other
    (mean-filled) columns over every row, replaces only the originally
    missing cells with its predictions, and checkpoints the result so the
    lineage stays one round deep.
    """
    cols = [target] + FOREST_FEATURES
    h = _houses(spark, root, ["house_id"] + cols)
    means = h.agg(*[F.avg(c).alias(c) for c in cols]).first()
    cur = h.select("house_id", F.col(target).isNull().alias("__missing"), *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in cols])
    cur = cut_lineage(cur)
    assembler = VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features")
    for r in range(rounds):
        data = assembler.transform(cur)
        forest = RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=10, maxDepth=5, seed=r).fit(data)
        cur = cut_lineage(
            forest.transform(data).select(
                "house_id", "__missing", F.when(F.col("__missing"), F.col("prediction")).otherwise(F.col(target)).alias(target), *FOREST_FEATURES
            )
        )
    return cur.select("house_id", target, F.col("__missing").cast("int").alias("is_imputed"))


USE_FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt"]


def impute_usecode_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Missing use codes predicted by a multinomial logistic model of the numeric attributes.

    Floor area enters as its logarithm, so the rare 100x area outliers do
    not dominate the standardised inputs. The penalty strength is chosen by
    3-fold cross-validated accuracy on the labelled rows, so weak
    attributes shrink the model towards the class priors instead of
    overfitting. Rows missing a predictor keep a NULL code.
    """
    h = _houses(spark, root, ["house_id", "usecode"] + USE_FEATURES)
    complete = complete_rows(h, USE_FEATURES).withColumn("log_finishedsqft", F.log(F.greatest(F.col("finishedsqft"), F.lit(1.0))))
    inputs = ["bedrooms", "bathrooms", "log_finishedsqft", "yearbuilt"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="usecode", outputCol="label", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=200),
        ]
    )
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, [1e-4, 1e-2, 1e-1]).build()
    search = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        numFolds=3,
        seed=42,
    )
    model = search.fit(complete.filter(F.col("usecode").isNotNull())).bestModel
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scorer = PipelineModel(stages=model.stages[1:])
    predicted = to_text.transform(scorer.transform(complete.filter(F.col("usecode").isNull())))
    fills = predicted.select("house_id", F.col("predicted").alias("__p"))
    out = h.join(fills, "house_id", "left")
    return out.select("house_id", F.coalesce(F.col("usecode"), F.col("__p")).alias("usecode_filled"))


OUTLIER_FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "lastsoldprice"]


def isolation_outliers(spark: SparkSession, root: str, trees: int = 100, sample_size: int = 100) -> DataFrame:
    """Isolation-forest scores of listings (trees grown on 100 rows each); label -1 marks an outlier."""
    h = complete_rows(_houses(spark, root, ["house_id"] + OUTLIER_FEATURES), OUTLIER_FEATURES)
    return isolation_forest_scores(h, "house_id", OUTLIER_FEATURES, trees, sample_size)


def novelty_scores(spark: SparkSession, root: str, nu: float = 0.05, gamma: float = 0.5, components: int = 64) -> DataFrame:
    """One-class kernel novelty scores with about ``nu`` of the training listings negative.

    Approximation, declared: an RBF kernel exp(-gamma |x - y|^2) on
    standardised attributes is replaced by random Fourier features; the
    one-class decision function is the kernel mean embedding of the
    training rows (one aggregation of the feature means) minus an offset,
    the ``nu`` quantile of the training scores, so that about ``nu`` of the
    training rows score negative.
    """
    h = complete_rows(_houses(spark, root, ["house_id"] + OUTLIER_FEATURES), OUTLIER_FEATURES)
    train = h.filter(F.col("house_id") % 10 < 7)
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in OUTLIER_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in OUTLIER_FEATURES]).first()
    z = [(F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0) for c in OUTLIER_FEATURES]
    w, b = sv.rff_weights(len(OUTLIER_FEATURES), components, gamma, seed=23)
    mapped = h.select("house_id", (F.col("house_id") % 10 < 7).alias("is_train"), sv.rff_map(z, w, b).alias("phi"))
    mean_row = mapped.filter("is_train").select(*[F.avg(F.col("phi")[j]).alias(f"a{j}") for j in range(components)]).first()
    centre = [float(mean_row[f"a{j}"]) for j in range(components)]
    raw = F.lit(0.0)
    for j, c in enumerate(centre):
        raw = raw + F.col("phi")[j] * F.lit(c)
    scored = mapped.withColumn("raw", raw)
    offset = scored.filter("is_train").approxQuantile("raw", [nu], 1e-4)[0]
    return scored.select("house_id", "is_train", (F.col("raw") - F.lit(offset)).alias("score"))


SVR_FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt"]


def house_svm_regressor(spark: SparkSession, root: str, epsilon: float = 0.1, reg: float = 1e-6) -> DataFrame:
    """Linear epsilon-insensitive regression of the valuation (L2 penalty), trained on house_id % 10 < 7.

    Uses the linear kernel on standardised attributes (rows and features as
    the ridge job); fitting is iteratively reweighted least squares over
    distributed weighted Gram matrices.
    """
    h = complete_rows(_houses(spark, root, ["house_id", "zestimate"] + SVR_FEATURES), ["zestimate"] + SVR_FEATURES)
    w, b, mu, sd, my, sy = sv.epsilon_svr(h.filter(F.col("house_id") % 10 < 7), SVR_FEATURES, "zestimate", epsilon, reg)
    pred = F.lit(float(b))
    for i, c in enumerate(SVR_FEATURES):
        pred = pred + (F.col(c) - F.lit(float(mu[i]))) / F.lit(float(sd[i])) * F.lit(float(w[i]))
    return h.filter(F.col("house_id") % 10 >= 7).select("house_id", (pred * F.lit(sy) + F.lit(my)).alias("prediction"))
