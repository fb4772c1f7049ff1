"""The per-sensor count as a retract changelog on a stream, with the counts kept in the
state store."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

CHANGELOG_OUTPUT = "seq BIGINT, is_add BOOLEAN, id STRING, cnt BIGINT"


class CountChangelogProcessor(StatefulProcessor):
    """The per-sensor count as a retract changelog on a stream: each reading removes the
    sensor's previous count (after its first) and adds the new one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues):
        n = self.count.get()[0] if self.count.exists() else 0
        seqs = pd.concat(list(rows))["seq"].sort_values().tolist()
        out_seq, out_add, out_cnt = [], [], []
        for s in seqs:
            if n > 0:
                out_seq.append(s)
                out_add.append(False)
                out_cnt.append(n)
            n += 1
            out_seq.append(s)
            out_add.append(True)
            out_cnt.append(n)
        self.count.update((n,))
        yield pd.DataFrame({"seq": pd.Series(out_seq, dtype="int64"), "is_add": pd.Series(out_add, dtype="bool"),
                            "id": pd.Series([key[0]] * len(out_seq), dtype="object"),
                            "cnt": pd.Series(out_cnt, dtype="int64")})

    def close(self) -> None:
        pass


def count_changelog_stream(readings: DataFrame) -> DataFrame:
    """Retract changelog ``(seq, is_add, id, cnt)`` of the per-sensor count, append mode."""
    return readings.select("id", "seq").groupBy("id").transformWithStateInPandas(
        CountChangelogProcessor(), CHANGELOG_OUTPUT, "append", "None")
