"""Test helper for measuring how much data reductions collect to the driver."""

from pyspark.sql.classic.dataframe import DataFrame


def track_collected_bytes(monkeypatch) -> list[int]:
    """Patch ``DataFrame.toArrow`` and return a list that records each collected table's size in bytes."""
    sizes, original_to_arrow = [], DataFrame.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(DataFrame, "toArrow", to_arrow_spy)
    return sizes
