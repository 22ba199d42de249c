"""Encryption, masking and key rotation for sensitive columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, raise_error, when

from forecourt.functions.columns import named, require_columns
from forecourt.functions.crypto import Cipher, new_key


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    require_columns(df, columns)
    return df.withColumns({name: transform(named(name)) for name in columns})


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Replace ``columns`` with tokens encrypted with ``key``. Values of any type are encrypted as strings."""
    return _transform_columns(df, columns, Cipher(df.sparkSession, key).encrypt)


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Decrypt ``columns`` to plaintext strings. The job fails on a wrong key or a tampered token."""
    return _transform_columns(df, columns, Cipher(df.sparkSession, key).decrypt)


def mask_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Irreversibly mask ``columns`` by encrypting them with an ephemeral key."""
    return encrypt_columns(df, columns, new_key())


def rekey_columns(
    df: DataFrame, columns: Sequence[str], current_key: bytes, target_key: bytes
) -> DataFrame:
    """Re-encrypt tokens from ``current_key`` to ``target_key``; plaintext exists only inside one expression.

    Tokens already encrypted with ``target_key`` are unchanged, so this is idempotent. A token that
    neither key can decrypt fails the job rather than becoming null.
    """
    if current_key == target_key:
        raise ValueError("The new key must differ from the old one")
    current_cipher = Cipher(df.sparkSession, current_key)
    target_cipher = Cipher(df.sparkSession, target_key)

    def rekey(token: Column) -> Column:
        rekeyed = coalesce(
            target_cipher.encrypt(current_cipher.try_decrypt(token)),
            when(target_cipher.try_decrypt(token).isNotNull(), token),
            raise_error(
                "A stored token opens under neither the old key nor the new one"
            ),
        )
        return when(token.isNotNull(), rekeyed)

    return _transform_columns(df, columns, rekey)
