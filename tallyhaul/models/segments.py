"""Customer segmentation by shipment volume, average cost and recency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    get,
    lit,
    log,
    stddev_pop,
)

from tallyhaul.models.tier_models import cost_level
from tallyhaul.shipping.tiers import UNKNOWN_TIER, get_latest_tiers
from tallyhaul.storage.scratch import materialize

_FEATURES = ("volume", "cost_level", "idle_days")
_MIN_TASKS = 4
_CUSTOMERS_PER_TASK = 250_000


def segment_customers(
    shipments: DataFrame, history: DataFrame, n_segments: int = 5
) -> DataFrame:
    """Return each customer's features, k-means ``segment`` and latest tier (for comparison only).

    Segments are numbered by ascending volume, so their ids are comparable across runs.
    """
    max_date = shipments.agg(F.max("shipment_date")).scalar()
    customers = materialize(
        shipments.groupBy("customer_id")
        .agg(
            log(count("*")).alias("volume"),
            cost_level(F.sum("shipping_cost"), count("*")).alias("cost_level"),
            F.max("shipment_date").alias("last_shipped"),
        )
        .withColumn("idle_days", datediff(max_date, "last_shipped"))
        .join(get_latest_tiers(history), "customer_id", "left")
        .fillna(UNKNOWN_TIER, ["tier"])
        .select("customer_id", "tier", *_FEATURES)
    )
    n_customers, means, stddevs = customers.agg(
        count("*"),
        array(*(F.round(avg(name), 9) for name in _FEATURES)),
        array(*(F.round(stddev_pop(name), 9) for name in _FEATURES)),
    ).first()
    if not n_customers:
        return customers.withColumn("segment", lit(0))
    feature_stats = zip(_FEATURES, means, stddevs)
    scaled = [
        (col(name) - mean) / (stddev or 1) for name, mean, stddev in feature_stats
    ]
    points = customers.withColumn("features", array_to_vector(array(*scaled)))
    # Seeded initialization depends on partitioning and row order, so derive both from the data.
    n_partitions = max(_MIN_TASKS, n_customers // _CUSTOMERS_PER_TASK)
    train_df = points.repartition(n_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    model = KMeans(k=n_segments, seed=0, maxIter=50, tol=0.01).fit(train_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(segment_ids, "prediction").alias("segment")
    return model.transform(points).select(*customers.columns, segment)
