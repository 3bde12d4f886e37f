"""Identity resolution and imputation of missing profile attributes."""

from pyspark.sql import DataFrame, SparkSession

from tarn.plans import identity, imputation, matching
from tarn.sources.export import WorkingCopy, read_export
from tarn.users import SATELLITE, SILVER


def similar_users(spark: SparkSession, export: str) -> DataFrame:
    """Return user pairs with the same country and birth date and a fuzzy name match.

    These are likely duplicate registrations with a typo in the name.
    """
    return identity.similar_users(read_export(spark, export, SILVER))


def identity_clusters(spark: SparkSession, export: str) -> DataFrame:
    """Publish and return the same-as table, which maps each user to their cluster's master key.

    Keys are linked transitively by a shared email, or by a shared name and birth timestamp.
    """
    return identity.publish_same_as(WorkingCopy(spark, export, link=[SILVER]))


def golden_records(spark: SparkSession, export: str) -> DataFrame:
    """Return the golden record for each identity cluster.

    Each attribute takes its latest non-null value across all user keys in the cluster.
    """
    return identity.golden_records(read_export(spark, export, SILVER))


def learn_user_matching(spark: SparkSession, export: str) -> DataFrame:
    """Score pairs of user keys with an unsupervised record linkage model.

    Unlike fixed rules, the model weights a match on a rare value above a match on a common one.
    """
    silver = read_export(spark, export, SILVER)
    satellite = read_export(spark, export, SATELLITE)
    return matching.learn_user_matching(silver, satellite).links


def impute_gender(spark: SparkSession, export: str) -> DataFrame:
    """Predict the gender of every user.

    Predictions fill in the mart's unknown genders; held-out users are used to measure accuracy.
    """
    return imputation.impute_gender(read_export(spark, export, SILVER)).predictions


def impute_country(spark: SparkSession, export: str) -> DataFrame:
    """Predict the country of every user.

    Predictions fill in missing countries; held-out users are used to measure accuracy.
    """
    return imputation.impute_country(read_export(spark, export, SILVER)).predictions
