"""Comparing tables without regard to row order."""


def rows(df, columns=None):
    """Rows of a DataFrame as sorted tuples, for order-free comparison."""
    cols = columns or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
