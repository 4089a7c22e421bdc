"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive derived columns so that each is computed exactly once per row.

    Spark pushes a filter below the projection that computes the columns it
    tests, substituting the expressions into the filter, so a filter on a
    parsed field would parse every body again.  Producing the columns through
    a one-element ``inline`` keeps them as generator outputs: filters on them
    stay above it, while filters on the input columns (such as the HTTP
    status) still move below it and skip the work for rows they drop.
    """
    bundle = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(bundle))
