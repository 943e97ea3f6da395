"""Join a micro-batch to existing rentals and lines, whether stored or accepted earlier.

Both tables are filtered to the micro-batch's rental ids before any other join. The id ranges are
pushed down to the scans, which skip row groups outside them. For a small micro-batch, the large
tables are never shuffled.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from slopeledger.operators import admission
from slopeledger.operators.changes import append_rows
from slopeledger.operators.grouping import filter_by_keys, key_range_predicate
from slopeledger.sources.database import Database
from slopeledger.sources.outputs import OutputFolder, Version
from slopeledger.sources.scratch import materialize


class MicroBatchRows(NamedTuple):
    """A micro-batch's new ``rentals``, and the child rows that reference a rental.

    ``matched`` rows are joined to their rental. ``waiting`` rows have no rental yet, and the job
    must publish them under that table name so that the next micro-batch can retry them.
    """

    rentals: DataFrame
    matched: DataFrame
    waiting: DataFrame


class ExistingRentalState:
    """Existing rentals and lines for the rental ids in a micro-batch."""

    def __init__(self, db: Database, output: OutputFolder, batch_df: DataFrame):
        self._db = db
        self._output = output
        self._rows = batch_df
        self._nearby = key_range_predicate(batch_df, "rental_id")

    def stored_rentals(self) -> DataFrame:
        return self._named(self._db["rentals"])

    def rentals(self) -> DataFrame:
        """Return the stored rentals plus those published as ``admitted_rentals``."""
        return self._named(
            self._output.accumulated("admitted_rentals", self._db["rentals"])
        )

    def lines(self) -> DataFrame:
        """Return the stored lines plus those published as ``admitted_lines``."""
        stored_lines = self._db["rental_lines"].drop("entered_at")
        return self._named(self._output.accumulated("admitted_lines", stored_lines))

    def admit_and_match(
        self, version: Version, child_rows: DataFrame
    ) -> MicroBatchRows:
        """Write the new rentals, then join ``child_rows`` and earlier waiting rows to rentals."""
        existing_rentals = materialize(self.rentals())
        new_rentals = version.write(
            "admitted_rentals", admission.new_rentals(self._rows, existing_rentals)
        )
        all_rentals = append_rows(existing_rentals, new_rentals)
        pending = child_rows.unionByName(
            self._output.current("waiting", child_rows.limit(0))
        )
        matched, waiting = (
            pending.join(all_rentals, "rental_id", how) for how in ("inner", "anti")
        )
        return MicroBatchRows(new_rentals, matched, waiting)

    def _named(self, df: DataFrame) -> DataFrame:
        return filter_by_keys(df.filter(self._nearby), self._rows, "rental_id")
