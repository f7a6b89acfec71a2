"""A test landing zone that simulates incremental file arrival for a market's feeds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

from tests.market import TABLE_SCHEMAS, Market, write_rows

Rows = Sequence[dict]


@dataclass(frozen=True)
class LandingZone:
    market: Market
    folder: Path

    def in_parts(
        self, split: Callable[[Rows], list[Rows]], *streaming_tables: str
    ) -> Callable[[], None]:
        """Write the static tables and return a function that writes the next streaming batch."""
        for name in TABLE_SCHEMAS.keys() - streaming_tables:
            write_rows(
                self.folder / f"{name}.parquet",
                self.market.tables[name],
                TABLE_SCHEMAS[name],
            )
        batch_ids = count()

        def write_next_batch() -> None:
            batch_id = next(batch_ids)
            for name in streaming_tables:
                path = self.folder / f"{name}.parquet" / f"{batch_id}.parquet"
                write_rows(
                    path, split(self.market.tables[name])[batch_id], TABLE_SCHEMAS[name]
                )

        return write_next_batch

    def land_new(self) -> str:
        """Flush the market's buffered rows to one new file per table and return the root path."""
        for name, schema in TABLE_SCHEMAS.items():
            table_dir = self.folder / f"{name}.parquet"
            if rows := self.market.tables.pop(name, []):
                write_rows(
                    table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
                    rows,
                    schema,
                )
        return str(self.folder)
