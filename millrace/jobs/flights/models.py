"""Training sets and models of arrival delay. All models and statistics are fitted on training days only."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName
from millrace.functions.numeric import label_ranges
from millrace.functions.times import hhmm_to_hour, is_hhmm
from millrace.jobs.flights.records import (
    CANCEL_THRESHOLD,
    COMPLETED_CONDITION,
    DECISIONS,
    ON_TIME_CONDITION,
    TAKEOFF_FEATURES,
    day_split,
    is_train_day,
    label_completed_flights,
)
from millrace.ml.metrics import decision_metrics, roc_auc
from millrace.ml.scoring import pipeline_scorer
from millrace.ml.training import (
    CATEGORY_PRIOR,
    SEED,
    fit_categorical_logistic,
    fit_linear,
    fit_logistic,
    fit_network,
    fit_on_expressions,
    extract_linear_weights,
    one_hot,
    save_model,
    fit_in_parallel,
    repartition_for_training,
    training_history,
)
from millrace.operators.joins import lookup_join, with_totals
from millrace.plans.lineage import checkpoint, stored
from millrace.plans.shaping import spread
from millrace.sources.catalog import replace_table
from millrace.sources.datasets import load_table
from millrace.sources.files import export
from millrace.workspace import Workspace

# Bin edges in hours and the day part label of each bin. Night spans midnight, so it appears at both ends.
DAY_PART_EDGES = [6, 10, 17, 21]
DAY_PARTS = ["night", "morning", "midday", "evening", "night"]
DAY_PART_INDICATORS = one_hot("day_part", ["night", "morning", "midday", "evening"])
AIRPORT_COLUMNS = ["origin", "dest"]


def day_part() -> Column:
    """Bin a flight's local departure time into a day part."""
    return label_ranges(hhmm_to_hour("dep_time"), DAY_PART_EDGES, DAY_PARTS).alias(
        "day_part"
    )


def split_by_day(
    flights: DataFrame, *columns: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Select `columns` from a scan of flights and split the rows by day into training and held-out sets."""
    examples = spread(flights).select(*columns, is_train_day().alias("is_train"))
    return examples.filter("is_train").drop("is_train"), examples.filter(
        "NOT is_train"
    ).drop("is_train")


def compute_avg_departure_delays(flights: DataFrame) -> DataFrame:
    """Return the mean time from scheduled departure to take-off on training days, per `origin` and local `dep_hour`."""
    train = flights.filter(
        F.expr(COMPLETED_CONDITION) & is_train_day() & is_hhmm("dep_time")
    )
    by_origin_hour = train.groupBy("origin", hhmm_to_hour("dep_time").alias("dep_hour"))
    return by_origin_hour.agg(
        F.expr("avg(dep_delay + taxi_out) AS avg_dep_delay")
    ).dropna()


def with_avg_departure_delay(flights: DataFrame, avg_delays: DataFrame) -> DataFrame:
    """Add `dep_hour` and look up `avg_dep_delay` in the output of `compute_avg_departure_delays`, defaulting to 0."""
    flights_with_hour = flights.withColumn("dep_hour", hhmm_to_hour("dep_time"))
    return lookup_join(
        flights_with_hour, avg_delays, ["origin", "dep_hour"], {"avg_dep_delay": 0.0}
    )


def flight_training_set(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Export labelled examples with their origin's hourly average delay, plus the delay lookup table for scoring."""
    out = out or Workspace.fresh(spark)
    flights = load_table(spark, data_dir, "flights")
    avg_delays = checkpoint(compute_avg_departure_delays(flights))
    export(avg_delays, out.folder("usual_delays"), "csv")
    valid_flights = (
        flights.filter(COMPLETED_CONDITION)
        .filter(is_hhmm("dep_time"))
        .dropna(subset=["dep_delay", "taxi_out", "arr_delay"])
    )
    examples = with_avg_departure_delay(spread(valid_flights), avg_delays).select(
        "flight_id",
        day_split().alias("data_split"),
        F.expr(f"int({ON_TIME_CONDITION}) AS ontime"),
        *TAKEOFF_FEATURES,
        "dep_hour",
        "avg_dep_delay",
        "carrier",
        "origin",
        "dest",
    )
    export(examples, out.folder("flight_examples"), "csv", by=["data_split"])
    return examples


def ontime_logistic_model(
    spark: SparkSession, data_dir: str, out: Workspace | None = None
) -> DataFrame:
    """Train and save a logistic model of on-time arrival, then reload it and score the held-out days."""
    out = out or Workspace.fresh(spark)
    flights = label_completed_flights(load_table(spark, data_dir, "flights")).filter(
        is_hhmm("dep_time")
    )
    train, held_out = split_by_day(
        flights, "flight_id", day_part(), "ontime", *TAKEOFF_FEATURES
    )
    model = fit_logistic(train, "ontime", [*TAKEOFF_FEATURES, *DAY_PART_INDICATORS])
    model_dir = out.folder("models/ontime_logistic")
    save_model(model, model_dir)
    replace_table(training_history(spark, model), out.table("ontime_logistic_loss"))
    scored = pipeline_scorer(PipelineModel.load(model_dir))(held_out, "probability")
    metrics = scored.agg(
        *decision_metrics("ontime", "probability", CANCEL_THRESHOLD, DECISIONS)
    )
    replace_table(metrics, out.table("ontime_logistic_metrics"))
    should_cancel = (F.col("probability") < CANCEL_THRESHOLD).alias("cancel")
    return scored.select(
        "flight_id", "day_part", "ontime", "probability", should_cancel
    )


def ontime_airport_model(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    penalty: float = 10.0,
) -> DataFrame:
    """Train and save a logistic model with per-airport weights, and compare held-out metrics with and without them."""
    out = out or Workspace.fresh(spark)
    flights = label_completed_flights(load_table(spark, data_dir, "flights"))
    train, held_out = split_by_day(
        flights, "flight_id", "ontime", *TAKEOFF_FEATURES, *AIRPORT_COLUMNS
    )
    train = repartition_for_training(train)
    fit_funcs = {
        "with_airports": partial(
            fit_categorical_logistic,
            train,
            "ontime",
            TAKEOFF_FEATURES,
            AIRPORT_COLUMNS,
            penalty,
        ),
        "without_airports": partial(fit_logistic, train, "ontime", TAKEOFF_FEATURES),
    }
    models = dict(
        zip(fit_funcs, fit_in_parallel(train, lambda fit: fit(), fit_funcs.values()))
    )
    save_model(models["with_airports"], out.folder("models/ontime_airports"))
    scored = stored(
        reduce(
            lambda df, name: pipeline_scorer(models[name])(df, name), models, held_out
        )
    )

    def evaluate_model(name: str) -> DataFrame:
        metrics = scored.agg(
            F.lit(name).alias("model"),
            *decision_metrics("ontime", name, CANCEL_THRESHOLD, DECISIONS),
        )
        return with_totals(metrics, roc_auc(scored, "ontime", name))

    replace_table(
        reduce(DataFrame.union, map(evaluate_model, models)),
        out.table("ontime_airport_metrics"),
    )
    probability = F.col("with_airports").alias("probability")
    return scored.select(
        "flight_id",
        "ontime",
        probability,
        (probability < CANCEL_THRESHOLD).alias("cancel"),
    )


def ontime_neural_model(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    iterations: int = 30,
) -> DataFrame:
    """Train and save an on-time neural network on take-off and airport features, and score the held-out days."""
    out = out or Workspace.fresh(spark)
    flights = label_completed_flights(load_table(spark, data_dir, "flights"))
    train, held_out = split_by_day(
        flights, "flight_id", "ontime", *TAKEOFF_FEATURES, *AIRPORT_COLUMNS
    )
    model = fit_network(
        train,
        "ontime",
        TAKEOFF_FEATURES,
        AIRPORT_COLUMNS,
        hidden=[64, 8],
        iterations=iterations,
    )
    save_model(model, out.folder("models/ontime_network"))
    scored = pipeline_scorer(model)(held_out, "probability")
    return scored.select("flight_id", "ontime", "probability")


def arrival_delay_linear_model(
    spark: SparkSession,
    data_dir: str,
    out: Workspace | None = None,
    penalty: float = CATEGORY_PRIOR,
) -> DataFrame:
    """Train and save a linear model of arrival delay, publish its weights as tables, and score the held-out days."""
    out = out or Workspace.fresh(spark)
    categorical_cols = ["carrier", "origin", "dest"]
    flights = load_table(spark, data_dir, "flights").dropna(
        subset=[*TAKEOFF_FEATURES, "arr_delay"]
    )
    train, held_out = split_by_day(
        flights, "flight_id", "arr_delay", *TAKEOFF_FEATURES, *categorical_cols
    )
    model = fit_linear(train, "arr_delay", TAKEOFF_FEATURES, categorical_cols, penalty)
    save_model(model, out.folder("models/arrival_delay"))
    weights = extract_linear_weights(spark, model)
    replace_table(weights.numeric, out.table("delay_numeric_weights"))
    replace_table(weights.categories, out.table("delay_category_weights"))
    scored = pipeline_scorer(model)(held_out, "predicted_delay")
    return scored.select("flight_id", "arr_delay", "predicted_delay")


def ontime_tree_models(
    spark: SparkSession, data_dir: str, trees: int = 20, boosting_steps: int = 20
) -> DataFrame:
    """Compare a decision tree, a random forest and boosted trees as predictors of on-time arrival on held-out days."""
    train, held_out = split_by_day(
        label_completed_flights(load_table(spark, data_dir, "flights")),
        "ontime",
        *TAKEOFF_FEATURES,
    )
    train = repartition_for_training(train)
    estimators = {
        "decision_tree": DecisionTreeClassifier(labelCol="ontime", seed=SEED),
        "random_forest": RandomForestClassifier(
            labelCol="ontime", numTrees=trees, seed=SEED
        ),
        "boosted_trees": GBTClassifier(
            labelCol="ontime",
            maxIter=boosting_steps,
            maxDepth=3,
            stepSize=0.5,
            seed=SEED,
        ),
    }
    models = fit_in_parallel(
        train, partial(fit_on_expressions, train, TAKEOFF_FEATURES), estimators.values()
    )
    return _compare_models(dict(zip(estimators, models)), held_out)


def ontime_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic model without each feature in turn to measure its contribution on the held-out days."""
    flights = label_completed_flights(load_table(spark, data_dir, "flights")).filter(
        is_hhmm("dep_time")
    )
    train, held_out = split_by_day(flights, day_part(), "ontime", *TAKEOFF_FEATURES)
    train = repartition_for_training(train)
    all_features = [*TAKEOFF_FEATURES, *DAY_PART_INDICATORS]
    feature_sets = {"all_inputs": all_features, "without_day_part": TAKEOFF_FEATURES}
    feature_sets |= {
        f"without_{name}": [feature for feature in all_features if feature != name]
        for name in TAKEOFF_FEATURES
    }
    models = fit_in_parallel(
        train, partial(fit_logistic, train, "ontime"), feature_sets.values()
    )
    return _compare_models(dict(zip(feature_sets, models)), held_out)


def _compare_models(models: dict[str, PipelineModel], held_out: DataFrame) -> DataFrame:
    scored_dfs = [
        pipeline_scorer(model)(held_out, "chance").withColumn("model", F.lit(name))
        for name, model in models.items()
    ]
    metric_exprs = decision_metrics("ontime", "chance", CANCEL_THRESHOLD, DECISIONS)
    return reduce(DataFrame.unionByName, scored_dfs).groupBy("model").agg(*metric_exprs)
