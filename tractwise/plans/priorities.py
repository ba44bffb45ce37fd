"""Prioritize census tracts for outreach and mental-health resources using model predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions import parse_count, per_thousand
from tractwise.operators.joins import lookup_join
from tractwise.operators.ranking import with_percentile, with_row_number
from tractwise.plans.base_tables import join_tracts_to_panel
from tractwise.plans.boroughs import build_year_panel
from tractwise.plans.city import LABEL, TableLoader, make_parquet_loader
from tractwise.plans.encoding import encode
from tractwise.plans.features import build_model_input, materialize_for_training
from tractwise.plans.records import clean_tracts, get_labelled_tracts
from tractwise.plans.searches import over_lasso_grid, search_lassos
from tractwise.plans.tracts import tract_event_rates
from tractwise.sources.schemas import CENSUS, JOBS
from tractwise.storage import materialize

# Weight of each need indicator per service. These are policy choices, not fitted values.
SERVICE_WEIGHTS = {
    "outreach": {"poverty": 0.5, "evictions": 0.35, "job_scarcity": 0.15},
    "mental_health": {"poverty": 0.5, "complaints": 0.35, "job_scarcity": 0.15},
}

# Percentile imputed for a missing indicator, e.g. the event rates of a tract with no bounding box.
_NEUTRAL_SCORE = 0.5


def predict_tract_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned Lasso's mean prediction for every populated tract, labelled or not."""
    load_source = make_parquet_loader(spark, data_dir)
    panel = materialize(build_year_panel(load_source))
    labelled_df = encode(
        join_tracts_to_panel(get_labelled_tracts(load_source(CENSUS)), panel)
    )
    _, model = search_lassos(
        materialize_for_training(build_model_input(labelled_df)), over_lasso_grid
    )
    populated_tracts = clean_tracts(load_source(CENSUS).filter(F.col("totalpop") > 0))
    return (
        model.transform(
            encode(join_tracts_to_panel(populated_tracts, panel), keep=["borough"])
        )
        .groupBy("census_tract", "borough", "totalpop", LABEL)
        .agg(F.avg("prediction").alias("predicted_childpoverty"))
    )


def tract_priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank populated tracts by predicted child poverty, city-wide and within each borough."""
    sort_order = [F.desc("predicted_childpoverty"), "census_tract"]
    ranked_df = with_row_number(
        predict_tract_need(spark, data_dir), "city_rank", sort_order
    )
    return with_row_number(ranked_df, "borough_rank", ["city_rank"], by=["borough"])


def resource_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each populated tract's share of the outreach and mental-health budgets.

    Predicted child poverty, evictions, complaints and public job scarcity are normalized to
    city-wide percentiles so that no outlier or scale dominates. Their weighted mean is the tract's
    need score for a service, and each budget is allocated in proportion to population times need.
    """
    event_rates = tract_event_rates(spark, data_dir).select(
        "census_tract", "evictions_per_1000", "complaints_per_1000"
    )
    tracts = (
        predict_tract_need(spark, data_dir)
        .drop(LABEL)
        .join(event_rates, "census_tract")
    )
    opening_rates = _compute_job_opening_rates(make_parquet_loader(spark, data_dir))
    tracts = materialize(
        lookup_join(tracts, opening_rates, ["borough"]).select(
            *tracts.columns, "openings_per_1000"
        )
    )
    tracts = materialize(tracts.join(_compute_service_needs(tracts), "census_tract"))

    demands = {
        service: F.col("totalpop") * F.col(f"{service}_need")
        for service in SERVICE_WEIGHTS
    }
    totals = tracts.agg(
        *[F.sum(demand).alias(service) for service, demand in demands.items()]
    ).first()
    need_structs = [
        F.struct(
            F.col(f"{service}_need").alias("need"), F.lit(service).alias("service")
        )
        for service in SERVICE_WEIGHTS
    ]
    shares_df = tracts.withColumns(
        {
            f"{service}_share": demand / totals[service]
            for service, demand in demands.items()
        }
    ).withColumn("lead_service", F.greatest(*need_structs)["service"])
    return with_row_number(
        shares_df,
        "priority",
        [F.greatest(*need_structs)["need"].desc(), "census_tract"],
    )


def _compute_job_opening_rates(load_source: TableLoader) -> DataFrame:
    """Compute public job openings per 1,000 residents. A work location may end in ', <borough>'."""
    borough = F.lower(F.trim(F.substring_index("work_location", ",", -1))).alias(
        "borough"
    )
    openings = (
        load_source(JOBS)
        .groupBy(borough, "job_id")
        .agg(F.max(parse_count("num_of_positions")).alias("openings"))
        .groupBy("borough")
        .agg(F.sum("openings").alias("openings"))
    )
    rate = per_thousand(F.coalesce("openings", F.lit(0)), "residents")
    return (
        clean_tracts(load_source(CENSUS))
        .groupBy("borough")
        .agg(F.sum("totalpop").alias("residents"))
        .join(openings, "borough", "left")
        .select("borough", rate.alias("openings_per_1000"))
    )


def _compute_service_needs(tracts: DataFrame) -> DataFrame:
    """Compute a ``<service>_need`` score between 0 and 1 for each tract and service."""
    indicators_df = tracts.select(
        "census_tract",
        F.col("predicted_childpoverty").alias("poverty"),
        F.col("evictions_per_1000").alias("evictions"),
        F.col("complaints_per_1000").alias("complaints"),
        (-F.col("openings_per_1000")).alias("job_scarcity"),
    ).unpivot("census_tract", None, "sign", "value")

    def get_percentile(indicator: str) -> Column:
        percentile = F.max(F.when(F.col("sign") == indicator, F.col("percentile")))
        return F.coalesce(percentile, F.lit(_NEUTRAL_SCORE))

    need_scores = [
        sum(
            weight * get_percentile(indicator) for indicator, weight in weights.items()
        ).alias(f"{service}_need")
        for service, weights in SERVICE_WEIGHTS.items()
    ]
    percentiles_df = with_percentile(
        indicators_df.dropna(), "percentile", "value", ["sign"]
    )
    return percentiles_df.groupBy("census_tract").agg(*need_scores)
