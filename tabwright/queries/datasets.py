"""Input datasets and models shared by several queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.classifiers.model import Classifier
from tabwright.domains import purchases, wines
from tabwright.domains.tables import read_table
from tabwright.operators.labels import LabelDomains
from tabwright.operators.segments import Segmentation, prototype_segmentations
from tabwright.plans import patient_segmentation
from tabwright.plans.evaluation import filter_labelled
from tabwright.plans.patient_segmentation import Cohort
from tabwright.plans.scoring import REQUEST_ID, deduplicate_requests
from tabwright.plans.wine_grading import NEIGHBOURS
from tabwright.runtime import scratch_path, repartition_for_parallelism
from tabwright.sources.outputs import publish

# Selects the manually defined prototype set used as the default centroids.
DEFAULT_PROTOTYPE_K = 3


def label_domains(spark: SparkSession, data_dir: str) -> LabelDomains:
    """Load the allowed labels for each target."""
    return LabelDomains.from_table(read_table(spark, data_dir, "label_domains"))


def read_all_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the red and white wine tables with a source tag, keeping incomplete rows."""
    return wines.union_sources(
        read_table(spark, data_dir, "red_wines"),
        read_table(spark, data_dir, "white_wines"),
    )


def usable_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled wines whose measurements are all finite."""
    return read_all_wines(spark, data_dir).filter(wines.FEATURES.is_usable(wines.LABEL))


def neighbour_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Fit a k-nearest neighbours classifier (k=15) on all usable wines."""
    return Classifier.fit(
        usable_wines(spark, data_dir),
        wines.IDS,
        wines.FEATURES,
        wines.LABEL,
        NEIGHBOURS,
    )


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the request IDs and JSON payloads from a request table."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, table_name).select(REQUEST_ID, "payload")
    )


def valid_wine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wine requests that pass strict schema validation as deduplicated, typed rows."""
    validated_df = wines.RECORD.gate(read_payloads(spark, data_dir, "wine_requests"))
    return deduplicate_requests(
        validated_df.filter("accepted").select(REQUEST_ID, *wines.FEATURES.names)
    )


def aligned_purchase_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase requests that contain all seven keys as typed rows. Redeliveries are not deduplicated."""
    return purchases.RECORD_FORMAT.align(
        read_payloads(spark, data_dir, "purchase_requests")
    )


def valid_patient_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient requests that pass validation. Redeliveries are not deduplicated."""
    return patient_segmentation.gate(
        read_table(spark, data_dir, "patient_requests")
    ).filter("accepted")


def patient_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    """Build the cohort of patients with complete features and fit its scaling parameters."""
    return Cohort.of(read_table(spark, data_dir, "patients"))


def prototype_models(
    spark: SparkSession, data_dir: str, cohort: Cohort
) -> dict[int, Segmentation]:
    """Build one model per prototype set, keyed by k, with centroids scaled to the cohort's feature space."""
    return prototype_segmentations(
        cohort.preprocessor, read_table(spark, data_dir, "patient_prototypes")
    )


def cohort_and_model(spark: SparkSession, data_dir: str) -> tuple[Cohort, Segmentation]:
    """Return the cohort and default prototype model. An empty cohort has no scaling, so the model has no centroids."""
    cohort = patient_cohort(spark, data_dir)
    models = (
        prototype_models(spark, data_dir, cohort) if cohort.preprocessor.n_rows else {}
    )
    return cohort, models.get(
        DEFAULT_PROTOTYPE_K, Segmentation(cohort.preprocessor, {})
    )


def save_prototype_model(spark: SparkSession, data_dir: str) -> str:
    """Save the default prototype model with the cohort's cluster profile and return the model path."""
    cohort, model = cohort_and_model(spark, data_dir)
    model_path = scratch_path(spark, "model")
    with publish(spark, model_path) as version_dir:
        patient_segmentation.save_model(
            spark, version_dir, model, cohort.profile(model)
        )
    return model_path


def uploads(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the uploaded lines for the given feeds."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "upload_lines")
    ).filter(F.col("feed").isin(*feeds))


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated past predictions that have a ground-truth label."""
    return filter_labelled(read_table(spark, data_dir, "past_predictions"))
