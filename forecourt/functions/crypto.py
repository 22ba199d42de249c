"""Non-deterministic, authenticated column-level encryption with AES-GCM.

Equal values produce different ciphertexts, so never group, join or partition on an encrypted column.
"""

import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    base64,
    length,
    lit,
    replace,
    try_aes_decrypt,
    try_to_binary,
    unbase64,
    when,
)

_KEY_SIZES = (16, 24, 32)
# Every ciphertext includes a 12-byte nonce and a 16-byte tag, even for an empty value.
_MIN_CIPHERTEXT_BYTES = 28


def new_key() -> bytes:
    """Generate a random 256-bit key."""
    return secrets.token_bytes(32)


def validate_key(key: object) -> None:
    """Raise ``ValueError`` if ``key`` is not a valid AES key."""
    if not isinstance(key, bytes) or len(key) not in _KEY_SIZES:
        raise ValueError("Encryption needs a key of 16, 24 or 32 bytes")


class Cipher:
    """Column expressions that encrypt and decrypt with a single key.

    Spark exposes literals in query plans, event logs and error messages. To avoid leaking the key, it is
    passed to the executors as a scalar subquery, for which Spark prints only the column name.
    """

    def __init__(self, spark: SparkSession, key: bytes):
        validate_key(key)
        self._key = spark.createDataFrame(pa.table({"key": [key]})).scalar()

    def encrypt(self, value: Column) -> Column:
        """Cast ``value`` to string and encrypt it as a Base64 token. Nulls are preserved."""
        ciphertext = aes_encrypt(value.cast("string"), self._key, lit("GCM"))
        return replace(base64(ciphertext), lit("\r\n"))

    def decrypt(self, token: Column) -> Column:
        """Decrypt ``token`` to a string. The job fails if the key is wrong or the token was tampered with."""
        return aes_decrypt(unbase64(token), self._key, lit("GCM")).cast("string")

    def try_decrypt(self, token: Column) -> Column:
        """Decrypt ``token`` to a string, or return null if it cannot be decrypted with this key."""
        ciphertext = try_to_binary(token, lit("base64"))
        ciphertext = when(length(ciphertext) >= _MIN_CIPHERTEXT_BYTES, ciphertext)
        return try_aes_decrypt(ciphertext, self._key, lit("GCM")).cast("string")
