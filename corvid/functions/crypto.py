"""Column encryption for stored contact data: AES in ECB mode with PKCS#5 padding, or GCM.

ECB is kept for compatibility with existing encrypted files: equal plaintexts
give equal ciphertexts and there is no integrity check. Prefer ``mode='GCM'``
for new data. A key given as text enters the query through ``key_column``, which
keeps it out of query plans and of Spark's event log.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Standard Base64 with padding.
_BASE64 = r"\A(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
# Bytes GCM adds to a text: a nonce of 12 and a tag of 16.
_GCM_BYTES = 28

DECRYPT_FUNCTION = "corvid_decrypt"


def key_column(spark: SparkSession, key: str) -> Column:
    """``key`` as a column whose value appears in no plan: a subquery over a one-row table."""
    return spark.createDataFrame([(key,)], "key string").select("key").scalar()


def _padding(mode: str) -> Column:
    return F.lit("PKCS" if mode == "ECB" else "DEFAULT")


def _hidden(key: Column | str) -> Column:
    return key if isinstance(key, Column) else key_column(SparkSession.active(), key)


def encrypt_column(plain: Column, key: Column | str, mode: str = "ECB") -> Column:
    """Base64 text (no line breaks) of the AES encryption of the UTF-8 text; NULL stays NULL."""
    cipher = F.aes_encrypt(plain, _hidden(key), F.lit(mode), _padding(mode))
    return F.translate(F.base64(cipher), "\r\n", "")


def decrypt_column(cipher_text: Column, key: Column | str, mode: str = "ECB") -> Column:
    """UTF-8 text of the decryption; NULL stays NULL.

    Text that is not padded standard Base64 of a possible ciphertext, or that does
    not decrypt (wrong key, bad padding), raises and fails the job. ECB has no
    integrity check and a wrong key passes the padding check for a few values in
    a thousand; the result must also be valid UTF-8, which catches those.
    """
    raw = F.to_binary(cipher_text, F.lit("base64"))
    size = F.length(raw)
    possible = (size > 0) & (size % 16 == 0) if mode == "ECB" else size >= _GCM_BYTES
    checked = F.when(cipher_text.isNull(), F.lit(None).cast("binary")) \
        .when(cipher_text.rlike(_BASE64) & possible, raw) \
        .otherwise(F.raise_error(F.lit("value is not an encrypted Base64 text")).cast("binary"))
    plain = F.aes_decrypt(checked, _hidden(key), F.lit(mode), _padding(mode)).cast("string")
    return F.when(plain.isNull() | F.is_valid_utf8(plain), plain).otherwise(
        F.raise_error(F.lit("decrypted value is not text; wrong key?")).cast("string"))


def register_decrypt_function(spark: SparkSession, name: str = DECRYPT_FUNCTION) -> str:
    """Register ``name(cipher_text, key)`` as a SQL function that runs in the JVM.

    Callable by name from SQL or with ``F.call_function``; it fails on values
    that do not decrypt, like ``decrypt_column``.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(cipher_text STRING, key STRING)
        RETURNS STRING
        RETURN CASE WHEN cipher_text IS NULL THEN CAST(NULL AS STRING)
          WHEN is_valid_utf8(CAST(aes_decrypt(
            CASE WHEN cipher_text RLIKE '{_BASE64.replace(chr(92), chr(92) * 2)}'
                      AND length(to_binary(cipher_text, 'base64')) > 0
                      AND length(to_binary(cipher_text, 'base64')) % 16 = 0
                 THEN to_binary(cipher_text, 'base64')
                 ELSE CAST(raise_error('value is not an encrypted Base64 text') AS BINARY) END,
            key, 'ECB', 'PKCS') AS STRING))
          THEN CAST(aes_decrypt(to_binary(cipher_text, 'base64'), key, 'ECB', 'PKCS') AS STRING)
          ELSE CAST(raise_error('decrypted value is not text; wrong key?') AS STRING) END
    """)
    return name
