"""The live gate reads a sensor's rows in parts."""

import pandas as pd

from sensorflow.streaming.wallclock import ControlGateProcessor


class Gate:
    """Stands in for a sensor's stored deadline, its timers and the clock."""

    def __init__(self, until):
        self.until, self.timers = until, {until} - {None}
        self.deleteTimer, self.registerTimer = self.timers.discard, self.timers.add

    def exists(self):
        return self.until is not None

    def get(self):
        return (self.until,)

    def update(self, state):
        self.until, = state

    def getCurrentProcessingTimeInMs(self):
        return 1000


def parts(read):
    """Made-up rows out of order, with the control that opens the gate in the second part."""
    columns = ["seq", "id", "timestamp", "temperature", "duration_ms", "is_control"]
    for rows in ([(9, "a", 1, 1.0, None, False), (2, "a", None, None, None, False)],
                 [(5, "a", None, None, 50, True), (3, "a", None, None, 0, True), (4, "a", 4, 2.0, None, False)]):
        read.append(len(rows))
        yield pd.DataFrame(rows, columns=columns)


def test_gate_takes_a_sensors_rows_in_parts():
    for until, passed, after in ((None, [9], 1050), (900, [9], 1050), (2000, [2, 4, 9], 2000)):
        processor, gate, read = ControlGateProcessor(), Gate(until), []
        processor.handle = processor.deadline = gate
        found = processor.handleInputRows(("a",), parts(read), gate)
        first = next(found)
        assert read == [2]  # later parts are not read yet
        assert sorted(pd.concat([first, *found])["seq"]) == passed
        assert gate.until == after and gate.timers == {after}
