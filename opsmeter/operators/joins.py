"""Left lookups from a fact to a dimension that never add or lose fact rows.

The join is an equi-join on the key columns with the time range as a
residual condition, so Spark plans a hash join and not a nested loop.  The
caller states whether the dimension passed a size check: a bounded side is
broadcast and the fact is not shuffled at all; otherwise both sides are
shuffled on the key, NULL or out-of-scope keys are spread over all
partitions instead of piling into one, and adaptive execution splits any
partition a hot key makes too large.  A dimension that is already partitioned by
its key is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmeter.operators.temporal import VALID_FROM, VALID_TO, in_force

# Key types that a hash can stand in for where a fact row has no key.
_SPREADABLE = ("string", "bigint", "int", "double")


def lookup_join(fact: DataFrame, dim: DataFrame, *, name: str,
                fact_keys: Sequence[Column], dim_keys: Sequence[str],
                payload: Column, at: Column | None = None,
                scope: Column | None = None, broadcast: bool = True,
                spread_by: Sequence[Column] = ()) -> DataFrame:
    """Left-join ``dim`` to ``fact`` and add ``payload`` as column ``name``.

    ``fact_keys[i]`` is matched with ``dim_keys[i]``.  With ``at`` the
    dimension must carry ``valid_from``/``valid_to`` and the row in force at
    ``at`` is taken.  ``scope`` limits the rows that may match; others keep a
    NULL ``name``, as do unmatched rows.  ``payload`` is an expression over
    the dimension's columns, typically a struct of its attributes, and is
    NULL exactly when nothing matched.
    """
    n = len(fact_keys)
    base = fact.columns
    fk = [f"__{name}_fk{i}" for i in range(n)]
    dk = [f"__{name}_dk{i}" for i in range(n)]
    keys = [F.when(scope, k) if scope is not None else k for k in fact_keys]
    left_cols = [F.col(c) for c in base] + [k.alias(c) for c, k in zip(fk, keys)]
    if at is not None:
        left_cols.append(at.alias(f"__{name}_at"))
    right_cols = [F.col(k).alias(c) for k, c in zip(dim_keys, dk)]
    if at is not None:
        right_cols += [F.col(VALID_FROM).alias(f"__{name}_from"),
                       F.col(VALID_TO).alias(f"__{name}_to")]
    right_cols.append(payload.alias(name))

    cond = [F.col(a) == F.col(b) for a, b in zip(fk, dk)]
    left = fact.select(*left_cols)
    if not broadcast:
        # Rows whose key is NULL can never match; a hash in the place of one key
        # part keeps them from piling into one reducer.  The condition itself
        # rules out that it matches by chance.
        kinds = dict(left.dtypes)
        spread = next((c for c in reversed(fk) if kinds[c] in _SPREADABLE), None)
        has_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk])
        basis = list(spread_by) or [F.col(c) for c in base[:4]]
        if spread:
            left = left.withColumns({
                f"__{name}_keyed": has_key,
                **{c: F.when(has_key, F.col(c)).otherwise(
                    (F.xxhash64(*basis) if c == spread else F.xxhash64(F.lit(i))).cast(kinds[c]))
                   for i, c in enumerate(fk) if kinds[c] in _SPREADABLE}})
            cond.append(F.col(f"__{name}_keyed"))
    if at is not None:
        cond.append(in_force(F.col(f"__{name}_at"), F.col(f"__{name}_from"),
                             F.col(f"__{name}_to")))
    right = dim.select(*right_cols)
    joined = left.join(F.broadcast(right) if broadcast else right,
                       reduce(lambda a, b: a & b, cond), "left")
    return joined.select(*[F.col(c) for c in base], F.col(name))
