"""Build labelled examples from facts: the low-power label and the train/test split."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import sql_double
from gustline.settings import DEFAULTS, Settings

IN_TRAINING = "subset = 'train'"
HELD_OUT = "subset = 'test'"


def low_power_label(low_power_kw: float = DEFAULTS.low_power_kw) -> Column:
    """Return 1 if power is strictly below the threshold, otherwise 0 (including null and NaN)."""
    return F.expr(f"if(power_output < {sql_double(low_power_kw)}, 1, 0)")


def train_test_split_column(
    key_col: str = "record_sid",
    share: float = DEFAULTS.train_share,
    seed: int = DEFAULTS.seed,
) -> Column:
    """Assign about ``share`` of all keys to ``train`` and the rest to ``test``.

    A seeded random split depends on the number of partitions. Hashing the key makes each row's
    assignment deterministic, regardless of the file layout or which other rows exist.
    """
    hash_threshold = min(math.ceil(share * 0x10000), 0xFFFF)
    return F.expr(
        f"if(md5(concat('{seed}:', string({key_col}))) < '{hash_threshold:04x}', 'train', 'test')"
    )


def build_examples(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``label`` and ``subset`` columns to the facts."""
    return facts.withColumns(
        {
            "label": low_power_label(settings.low_power_kw),
            "subset": train_test_split_column(
                share=settings.train_share, seed=settings.seed
            ),
        }
    )


def get_train_set(examples: DataFrame) -> DataFrame:
    """Return the training examples."""
    return examples.filter(IN_TRAINING)


def held_out(examples: DataFrame) -> DataFrame:
    """Return the held-out test examples, which must not be used for fitting."""
    return examples.filter(HELD_OUT)
