"""Catalogue key and identity of a trained model."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_key(segment, variant) -> Column:
    """Segment in lower case, spaces and '/' as '_', dots removed, then '_' and the variant.

    'Titulos e Val. Mob.' with 'full' gives 'titulos_e_val_mob_full'.
    """
    base = F.translate(F.lower(_col(segment)), " /.", "__")
    return F.concat(base, F.lit("_"), _col(variant))


def model_id(segment, variant, algorithm) -> Column:
    """Identity of a model, also the name of its folder.

    A key is for readers: segments that differ only in case, dots or slashes share one. The
    identity tells their models apart.
    """
    return F.substring(F.sha2(F.concat_ws("\n", _col(segment), _col(variant), _col(algorithm)), 256), 1, 16)


def model_id_text(segment: str, variant: str, algorithm: str) -> str:
    """The same identity computed in Python, for driver-side bookkeeping of fitted models."""
    return hashlib.sha256("\n".join([segment, variant, algorithm]).encode()).hexdigest()[:16]
