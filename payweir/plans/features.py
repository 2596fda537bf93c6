"""Derive fraud features from the ledger and prepare them for training."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from payweir.ml import dataset
from payweir.ml.deployment import AccountProfiles
from payweir.ml.oversampling import smote
from payweir.ml.scaling import QuartileScaler
from payweir.ml.store import ModelStore
from payweir.operators import features
from payweir.plans import inputs
from payweir.sources.files import publish_csv, publish_table
from payweir.sources.tables import create_local_dataframe
from payweir.workspace import materialize, resolve_output_dir, scratch_scope


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every clean transfer and cash-out with all 33 features, as CSV."""
    with scratch_scope(spark):
        features_df = inputs.load_ledger_features(spark, data_dir)
        return publish_csv(
            features_df, resolve_output_dir(spark, output_dir), "features"
        )


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account drain and balance discrepancy features for each payment."""
    return inputs.load_ledger_row_features(spark, data_dir).select(
        "txn_id", *features.BALANCE_FEATURES
    )


def amount_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount, time and transaction type features for each payment."""
    feature_cols = [
        *features.AMOUNT_FEATURES,
        *features.TIME_FEATURES,
        *features.TYPE_FEATURES,
    ]
    return inputs.load_ledger_row_features(spark, data_dir).select(
        "txn_id", *feature_cols
    )


def sender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features that compare each payment with its sender's typical amounts."""
    payments_df = materialize(
        inputs.load_in_scope_ledger(spark, data_dir).select(
            "txn_id", "nameorig", "amount"
        )
    )
    return features.with_sender_features(payments_df).drop("amount")


def destination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender and payment counts for each payment's receiver."""
    payments_df = materialize(
        inputs.load_in_scope_ledger(spark, data_dir).select(
            "txn_id", "namedest", "nameorig"
        )
    )
    return features.with_receiver_features(payments_df).drop("nameorig")


def stored_profile_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute account features for held-out payments using profiles from the training split."""
    columns = ["txn_id", "step", "amount", "nameorig", "namedest"]
    payments_df = materialize(
        inputs.load_in_scope_ledger(spark, data_dir).select(*columns)
    )
    is_train = dataset.time_split(payments_df) == "train"
    profiles = AccountProfiles.publish(
        payments_df.where(is_train), resolve_output_dir(spark, output_dir)
    )
    test_df = profiles.describe(payments_df.where(~is_train))
    feature_cols = [*features.SENDER_FEATURES, *features.RECEIVER_FEATURES]
    return test_df.select("txn_id", "sender_known", "dest_known", *feature_cols)


def publish_matrix(matrix_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish a model matrix partitioned by split, along with its feature order."""
    indexed_features = enumerate(features.MODEL_FEATURES)
    feature_order_df = create_local_dataframe(
        matrix_df.sparkSession, indexed_features, "position int, feature string"
    )
    publish_table(feature_order_df.coalesce(1), output_dir, "feature_order")
    return publish_table(
        matrix_df, output_dir, "model_matrix", partition_by=["split_name"]
    )


def model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 31 model features with a chronological 80/20 train/test split."""
    with scratch_scope(spark):
        matrix_df = dataset.model_matrix(inputs.load_split_features(spark, data_dir))
        return publish_matrix(matrix_df, resolve_output_dir(spark, output_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's class balance and the resulting class weights for training."""
    payments_df = materialize(
        inputs.load_in_scope_ledger(spark, data_dir).select("txn_id", "step", "isfraud")
    )
    return dataset.summarise_splits(
        payments_df.withColumn("split_name", dataset.time_split(payments_df))
    )


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Balance the training split by oversampling the minority class with SMOTE."""
    return smote(
        inputs.materialise_model_matrix(spark, data_dir).where("split_name = 'train'"),
        seed=seed,
    )


def robust_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a median/IQR scaler on the training split, save it and apply it to all rows."""
    matrix_df = inputs.materialise_model_matrix(spark, data_dir)
    scaler = QuartileScaler(features.MODEL_FEATURES).fit(
        matrix_df.where("split_name = 'train'")
    )
    store = ModelStore.under(spark, output_dir)
    store.save("scaler", PipelineModel([scaler]))
    return store.load("scaler").transform(matrix_df.drop("isfraud"))
