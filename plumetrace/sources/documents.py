"""JSON documents of timed runs and model evaluations, parsed into typed rows.

Documents are parsed with ``from_json`` against fixed schemas (JVM side, no Python). A body
counts as valid when it parses as a JSON object; truncated bodies are kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stages of a timed run, in pipeline order.
STAGES = ["stage1_data_load", "stage2_colocation", "stage3_era5_join", "stage4_labelling", "stage5_gbt"]
COUNT_METRICS = ["so2_input_rows", "no2_input_rows", "era5_input_rows", "coloc_rows", "era5_joined_rows",
                 "labelled_rows", "volcanic_rows", "industrial_rows"]
SCORE_METRICS = ["auc_roc", "f1", "accuracy"]

RUN_SCHEMA = (
    "experiment string, n_workers double, n_days double, total_elapsed_s double, "
    f"timings struct<{', '.join(f'{s}: double' for s in STAGES)}>, "
    f"metrics struct<{', '.join(f'{m}: bigint' for m in COUNT_METRICS)}, "
    f"{', '.join(f'{m}: double' for m in SCORE_METRICS)}>"
)

MODEL_FIELDS = ["auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "tn", "fp", "fn", "tp", "train_time_s"]
_COUNT_FIELDS = {"tn", "fp", "fn", "tp"}
EVAL_SCHEMA = (
    "variant string, split string, models array<struct<model: string, "
    + ", ".join(f"{f}: {'bigint' if f in _COUNT_FIELDS else 'double'}" for f in MODEL_FIELDS)
    + ">>, feature_importances map<string, map<string, double>>"
)


def is_json_object(body) -> F.Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(body).isNotNull()


def run_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid scaling-run rows, quarantined scaling_run documents).

    Valid: a JSON object with numeric n_workers and total_elapsed_s. experiment is 'weak' for
    'weak_scaling' bodies, else 'strong'; n_days defaults to 5.
    """
    runs = docs.where(F.col("kind") == "scaling_run")
    parsed = runs.select("doc_path", is_json_object(F.col("body")).alias("is_object"),
                         F.from_json("body", RUN_SCHEMA).alias("j"))
    valid = (F.col("is_object") & F.col("j.n_workers").isNotNull() & F.col("j.total_elapsed_s").isNotNull())
    good = parsed.where(valid).select(
        "doc_path",
        F.when(F.col("j.experiment") == "weak_scaling", "weak").otherwise("strong").alias("experiment"),
        F.col("j.n_workers").cast("int").alias("n_workers"),
        F.coalesce(F.col("j.n_days").cast("int"), F.lit(5)).alias("n_days"),
        F.col("j.total_elapsed_s").alias("total_elapsed_s"),
        *[F.col(f"j.timings.{s}").alias(s) for s in STAGES],
        *[F.col(f"j.metrics.{m}").alias(m) for m in COUNT_METRICS + SCORE_METRICS])
    bad = parsed.where(~F.coalesce(valid, F.lit(False))).select(
        "doc_path", F.when(~F.col("is_object"), "invalid_json").otherwise("missing_fields").alias("reason"))
    return good, bad


def eval_documents(docs: DataFrame) -> DataFrame:
    """Valid model_eval documents: doc_path and the parsed body ``j``."""
    evals = docs.where(F.col("kind") == "model_eval")
    return (evals.where(is_json_object(F.col("body")))
            .select("doc_path", F.from_json("body", EVAL_SCHEMA).alias("j")))


def model_rows(docs: DataFrame) -> DataFrame:
    """One row per valid evaluation document and model, with specificity = tn / (tn + fp)."""
    ev = eval_documents(docs).select("doc_path", "j.variant", "j.split", F.explode("j.models").alias("m"))
    out = ev.select("doc_path", "variant", "split", F.col("m.model").alias("model"),
                    *[F.col(f"m.{f}").alias(f) for f in MODEL_FIELDS])
    denom = F.col("tn") + F.col("fp")
    return out.withColumn("specificity", F.col("tn").cast("double") / F.when(denom != 0, denom).cast("double"))


def importance_rows(docs: DataFrame) -> DataFrame:
    """(doc_path, variant, model, feature, weight) for every recorded feature importance."""
    ev = eval_documents(docs).select("doc_path", "j.variant",
                                     F.explode("j.feature_importances").alias("model", "features"))
    return ev.select("doc_path", "variant", "model", F.explode("features").alias("feature", "weight"))
