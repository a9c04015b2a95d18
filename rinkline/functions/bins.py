"""Equal-width binning (left- or right-closed) and quantile binning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Bins:
    """`count` bins of equal `width`, starting at `low`. Out-of-range values get a null bin."""

    low: int
    width: int
    count: int

    @property
    def high(self) -> int:
        return self.low + self.width * self.count

    @property
    def lower_edges(self) -> range:
        return range(self.low, self.high, self.width)

    def left_closed(self, value: str) -> str:
        """Return the index of the bin [a, b) containing `value`. The last bin includes its upper edge."""
        bin_index = (
            f"least(floor(({value} - {self.low}) / {self.width}), {self.count - 1})"
        )
        return f"if({value} >= {self.low} and {value} <= {self.high}, cast({bin_index} as int), null)"

    def right_closed(self, value: str) -> str:
        """Return the index of the bin (a, b] containing `value`. The lowest edge is excluded."""
        bin_index = f"ceil(({value} - {self.low}) / {self.width}) - 1"
        return f"if({value} > {self.low} and {value} <= {self.high}, cast({bin_index} as int), null)"

    def lower_edge(self, bin_index: str) -> str:
        return f"({self.low} + {self.width} * {bin_index})"

    def midpoint(self, bin_index: str) -> str:
        return f"({self.low} + {self.width} * ({bin_index} + 0.5D))"


def quantile_bin(rows_below: str, num_rows: str, num_bins: int) -> str:
    """Return the quantile bin (edge k, edge k + 1] of a value with `rows_below` smaller values; null for the minimum.

    Edge k is the sorted value at index floor((num_rows - 1) * k / num_bins). It is less than the value
    if and only if that index is less than `rows_below`, so the edges never have to be computed.
    """
    return f"if({rows_below} > 0, cast(({num_bins} * {rows_below} - 1) div ({num_rows} - 1) as int), null)"
