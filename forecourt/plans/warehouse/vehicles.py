"""Jobs that standardize, match and group the members of the vehicle dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, count, expr, lit

from forecourt.functions.text import fold_name
from forecourt.operators.components import connected_components
from forecourt.operators.frames import skew_aware_join, union_all
from forecourt.operators.fuzzy import fuzzy_match_names
from forecourt.runtime import materialize
from forecourt.sources.lake import Lake
from forecourt.warehouse import star, views
from forecourt.warehouse.conforming import conform_dimension, get_referencing_facts


def vehicle_name_standardize(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map all spellings of a vehicle to the one with the most sales facts, in `marts/vehicle_names`.

    Spellings may differ in case, whitespace and hyphens. A vehicle with a null make or model maps to itself.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    fact_counts = (
        lake.read("fact_sales").groupBy("vehicle_id").agg(count("*").alias("facts"))
    )
    # Normalized names contain no newline, so it is a safe separator and prevents collisions with the id fallback.
    name_key = concat(fold_name(col("make")), lit("\n"), fold_name(col("model")))
    vehicles = lake.read("dim_vehicle").withColumn(
        "name", coalesce(name_key, expr("string(vehicle_id)"))
    )
    canonical_expr = "min_by(struct(vehicle_id, make, model), struct(-coalesce(facts, 0), vehicle_id))"
    canonical_vehicles = (
        vehicles.join(fact_counts, "vehicle_id", "left")
        .groupBy("name")
        .agg(expr(f"{canonical_expr} AS standard"), count("*").alias("spellings"))
    )
    mapping = skew_aware_join(vehicles, canonical_vehicles, ["name"]).selectExpr(
        "vehicle_id",
        "standard.vehicle_id AS standard_id",
        "standard.make AS standard_make",
        "standard.model AS standard_model",
        "spellings",
    )
    return lake.publish("marts/vehicle_names", mapping)


def warehouse_conform_vehicles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish in `marts/conformed` a copy of the warehouse in which all spellings of a vehicle are one member.

    Its sales and its recalls then meet. Returns every given row of the three tables as KEPT, MOVED or
    DROPPED. The copy is a lake of its own, which the daily run does not touch.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    conformed = Lake(spark, lake.new_output("marts/conformed"))
    conform_dimension(
        lake,
        conformed,
        star.VEHICLES,
        vehicle_name_standardize(spark, data_dir, lake.root),
    )

    action = "CASE WHEN vehicle_id IS NULL THEN 'DROPPED' WHEN vehicle_id = old_vehicle_id THEN 'KEPT' ELSE 'MOVED' END"
    return union_all(
        lake.read(table.table)
        .selectExpr(f"{table.id} AS id", "vehicle_id AS old_vehicle_id")
        .join(
            conformed.read(table.table).selectExpr(f"{table.id} AS id", "vehicle_id"),
            "id",
            "left",
        )
        .selectExpr(f"'{table.table}' AS table_name", "*", f"{action} AS action")
        for table in (star.VEHICLES, *get_referencing_facts(star.VEHICLES))
    )


def recall_vehicle_fuzzy_match(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match each recalled vehicle without sales to a sold model of the same make, within edit distance 2."""
    lake = Lake.open(spark, data_dir, lake_dir)
    referenced_vehicles = (
        lake.read("fact_sales")
        .selectExpr("vehicle_id", "true AS sold")
        .union(lake.read("fact_recalls").selectExpr("vehicle_id", "false"))
        .groupBy("vehicle_id")
        .agg(bool_or("sold").alias("sold"))
        .join(views.vehicles(lake, "make", "model"), "vehicle_id")
        .selectExpr(
            "vehicle_id AS id",
            "lower(make) AS scope",
            "lower(model) AS name",
            "model",
            "sold",
        )
    )
    vehicles = materialize(referenced_vehicles, "vehicles")
    sold = vehicles.filter("sold")
    unsold = vehicles.filter("NOT sold")
    models = sold.selectExpr("id AS matched_id", "model AS matched_model")
    matches = fuzzy_match_names(unsold, sold).join(models, "matched_id")
    joined = unsold.join(matches, "id", "left")
    return joined.selectExpr(
        "id AS vehicle_id", "matched_id", "matched_model", "distance"
    )


def recall_vehicle_families(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group vehicles into families: the connected components of the graph of shared recalls.

    Each vehicle in a recall is linked to the recall's smallest vehicle id (its hub) rather than pairwise,
    so there is only one edge per fact row. Each recall is also counted once, at its hub.
    """
    facts = Lake.open(spark, data_dir, lake_dir).read("fact_recalls")
    facts_with_recall_id = facts.filter("recall_id IS NOT NULL")
    hubs = facts_with_recall_id.groupBy("recall_id").agg(
        F.min("vehicle_id").alias("hub")
    )
    edges = skew_aware_join(facts_with_recall_id, hubs, ["recall_id"]).selectExpr(
        "hub AS a", "vehicle_id AS b"
    )
    components = connected_components(edges.filter("a != b").distinct()).toDF(
        "vehicle_id", "label"
    )

    vehicles = (
        facts.selectExpr("vehicle_id", "0 AS recalls")
        .union(hubs.selectExpr("hub", "1"))
        .groupBy("vehicle_id")
        .agg(F.sum("recalls").alias("recalls"))
        .join(components, "vehicle_id", "left")
        .withColumn("label", coalesce("label", "vehicle_id"))
    )
    families = vehicles.groupBy("label").agg(
        F.min("vehicle_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("recalls").alias("family_recalls"),
    )
    return skew_aware_join(
        vehicles.select("vehicle_id", "label"), families, ["label"]
    ).drop("label")
