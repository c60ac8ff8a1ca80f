"""SSH login queries: password attacks, suspected compromises and post-compromise activity."""

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.rules import LINUX
from logwarden.plans import campaigns, logins, movement
from logwarden.queries.dataset import Dataset


def login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every login attempt with its outcome, account and client."""
    return Dataset(spark, folder).attempts().select(*logins.ATTEMPT_COLUMNS)


def targeted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the accounts targeted by attackers and whether any attempt succeeded."""
    return logins.summarize_targeted_accounts(Dataset(spark, folder).attempts())


def brute_force_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect clients with more than 20 failed logins in any ten-minute window."""
    return logins.detect_brute_force_peaks(Dataset(spark, folder).attempts())


def password_spraying(spark: SparkSession, folder: str) -> DataFrame:
    """Detect clients that try many accounts only once or twice each in a day."""
    return logins.detect_password_spraying(Dataset(spark, folder).attempts())


def distributed_account_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect accounts attacked by many clients on the same day."""
    return logins.detect_distributed_account_attacks(Dataset(spark, folder).attempts())


def unfamiliar_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Detect logins to an established account from a client not previously seen for it."""
    return logins.unfamiliar_logins(Dataset(spark, folder).attempts())


def logins_after_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected compromises: successful logins from clients with recent failed attempts."""
    return logins.logins_after_failures(Dataset(spark, folder).attempts())


def sudo_after_suspect_login(spark: SparkSession, folder: str) -> DataFrame:
    """Find sudo commands run within an hour after a suspected compromise."""
    dataset = Dataset(spark, folder)
    suspicious_logins = logins.flag_break_ins(dataset.attempts()).filter("is_break_in")
    return logins.find_sudo_after_logins(suspicious_logins, dataset.events(LINUX))


def lateral_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Trace lateral movement between hosts after suspected compromises."""
    return movement.lateral_movement(Dataset(spark, folder).attempts())


def attack_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients into campaigns by the rare account names they have in common."""
    return campaigns.find_attack_campaigns(Dataset(spark, folder).attempts())


def similar_attackers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of clients that target nearly identical sets of account names."""
    return campaigns.similar_attackers(Dataset(spark, folder).attempts())
