"""Column-level protection of confidential text with AES-256-GCM.

Spark's ``aes_encrypt`` in GCM mode writes a fresh random 12-byte nonce, the
ciphertext and the 16-byte authentication tag into one binary value, so equal
texts give different bytes.  ``aes_decrypt`` checks the tag and fails the
job on a value that was altered or encrypted under another key, rather than
returning wrong text.

Keys never stand in a query as constants, which plans and logs would show:
they enter as the content of a one-row table.

Stored tables are best sealed with data keys (:func:`seal_columns`).  Random keys encrypt the rows, a
master key encrypts those keys, and each row names its key.  Changing the master key then means
encrypting a small table of keys again; the rows stay as they are.
"""

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Confidential columns of the issue dimension.
CONFIDENTIAL_ISSUE_COLUMNS = ("title", "url")


#: Data keys of one sealed table: enough that no key protects too much, few enough to send everywhere.
DATA_KEYS = 64


def _key(spark: SparkSession, key) -> Column:
    """A caller's key (a Column, 32 bytes or text of 32 bytes) as a Column that no plan spells out."""
    if isinstance(key, Column):
        return key
    if isinstance(key, str):
        key = key.encode("utf-8")
    if len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    return spark.createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt_columns(df: DataFrame, columns, key) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its AES-256-GCM ciphertext (null stays null)."""
    k = _key(df.sparkSession, key)
    cols = set(columns)
    return df.select(*[
        F.aes_encrypt(F.col(c).cast("binary"), k, F.lit("GCM")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def decrypt_columns(df: DataFrame, columns, key) -> DataFrame:
    """Inverse of :func:`encrypt_columns`: the columns back as UTF-8 text."""
    k = _key(df.sparkSession, key)
    cols = set(columns)
    return df.select(*[
        F.aes_decrypt(F.col(c), k, F.lit("GCM")).cast("string").alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def _under(column: str, key: Column) -> Column:
    return F.aes_encrypt(F.col(column).cast("binary"), key, F.lit("GCM"))


def seal_columns(df: DataFrame, columns, master_key, row_key: str, data_keys: int = DATA_KEYS) -> tuple:
    """``df`` with ``columns`` encrypted under random data keys, and the table of these keys.

    Each row gets a ``key_id``; the second table maps it to ``data_key``, encrypted under the master key.
    Rows are dealt to keys by ``row_key``.  Every call makes new keys.
    """
    spark = df.sparkSession
    made = [(i, uuid.uuid4().hex, bytearray(secrets.token_bytes(32))) for i in range(data_keys)]
    keys = spark.createDataFrame(made, "_slot int, key_id string, _plain binary")
    slot = F.pmod(F.xxhash64(row_key), F.lit(data_keys)).cast("int")
    rows = df.withColumn("_slot", slot).join(F.broadcast(keys), "_slot")  # as many rows as data keys
    cols = set(columns)
    sealed = rows.select(*[_under(c, F.col("_plain")).alias(c) if c in cols else F.col(c) for c in df.columns], "key_id")
    return sealed, keys.select("key_id", _under("_plain", _key(spark, master_key)).alias("data_key"))


def rotate_master_key(keys: DataFrame, old_key, new_key) -> DataFrame:
    """The table of data keys, encrypted under a new master key instead of the old one."""
    plain = F.aes_decrypt("data_key", _key(keys.sparkSession, old_key), F.lit("GCM"))
    return keys.select("key_id", plain.alias("_plain")).select(
        "key_id", _under("_plain", _key(keys.sparkSession, new_key)).alias("data_key"))


def open_columns(sealed: DataFrame, keys: DataFrame, columns, master_key) -> DataFrame:
    """Inverse of :func:`seal_columns`: the columns back as text, without ``key_id``."""
    plain = keys.select("key_id", F.aes_decrypt("data_key", _key(keys.sparkSession, master_key), F.lit("GCM")).alias("_plain"))
    cols = set(columns)
    return sealed.join(plain, "key_id").select(*[
        F.aes_decrypt(F.col(c), F.col("_plain"), F.lit("GCM")).cast("string").alias(c) if c in cols else F.col(c)
        for c in sealed.columns if c != "key_id"
    ])
