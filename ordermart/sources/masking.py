"""Mask passwords and card numbers to keep their plaintext values out of the mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, length, lit, right, sha2, when

from ordermart.functions.text import extract_digits
from ordermart.sources.mart import Mart
from ordermart.sources.tables import SourceTables

MASKED_FEED = "masked/staging_customers"


def mask_customer_secrets(
    spark: SparkSession, source: str, target: str | None = None, salt: str = "test-salt"
) -> DataFrame:
    """Publish the customer feed with passwords and card numbers replaced by salted hashes.

    Hashing is deterministic, so merges can still detect changes. The default salt is public and
    only suitable for testing: pass a secret salt and use the same one in every run.
    """
    masked_df = mask_secrets(
        SourceTables(spark, source)["staging_customers"], salt
    ).distinct()
    published_df = Mart(spark, target).publish(MASKED_FEED, masked_df)
    return published_df.select(
        "stage_id", "customer_id", "password_digest", "card_digest", "card_last4"
    )


def mask_secrets(df: DataFrame, salt: str) -> DataFrame:
    """Replace the password and card number columns with salted SHA-256 hashes.

    Also adds `card_last4`, which is null unless the card number has more than four digits.
    """

    def hash_column(column: str) -> Column:
        return sha2(concat(lit(salt), column), 256)

    card_digits = extract_digits("credit_card_number")
    return df.withColumns(
        {
            "password_digest": hash_column("login_password"),
            "card_digest": hash_column("credit_card_number"),
            "card_last4": when(length(card_digits) > 4, right(card_digits, lit(4))),
        }
    ).drop("login_password", "credit_card_number")
