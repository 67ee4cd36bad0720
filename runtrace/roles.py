"""Column roles of a run table.

A run table has a key column (the run id), a time column (elapsed days), an
optional export row number, and measurement columns whose role is given by a
name prefix: statics (design scalars recorded once per run), controls
(step-like inputs) and states (measured quantities).
"""

from __future__ import annotations

from dataclasses import dataclass

# Project variable names of the run-table columns, in file order.  Scoring
# messages and model metadata use the project spelling; run tables use lower
# snake case.
COLUMN_TO_PROJECT = {
    "z_feed_start": "Z:FeedStart",
    "z_feed_end": "Z:FeedEnd",
    "z_feed_rate_glc": "Z:FeedRateGlc",
    "z_feed_rate_gln": "Z:FeedRateGln",
    "z_ph_start": "Z:phStart",
    "z_ph_end": "Z:phEnd",
    "z_ph_shift": "Z:phShift",
    "z_temp_start": "Z:tempStart",
    "z_temp_end": "Z:tempEnd",
    "z_temp_shift": "Z:tempShift",
    "z_stir": "Z:Stir",
    "z_do": "Z:DO",
    "z_exp_duration": "Z:ExpDuration",
    "w_temp": "W:temp",
    "w_ph": "W:pH",
    "w_feed_glc": "W:FeedGlc",
    "w_feed_gln": "W:FeedGln",
    "x_vcd": "X:VCD",
    "x_glc": "X:Glc",
    "x_gln": "X:Gln",
    "x_amm": "X:Amm",
    "x_lac": "X:Lac",
    "x_lysed": "X:Lysed",
}
PROJECT_TO_COLUMN = {v: k for k, v in COLUMN_TO_PROJECT.items()}
PROJECT_VARIABLES = tuple(COLUMN_TO_PROJECT.values())

TARGET_NAME = "Y:Titer"


def project_name(column: str) -> str:
    """Project spelling of a run-table column (`x_vcd` -> `X:VCD`)."""
    if column in COLUMN_TO_PROJECT:
        return COLUMN_TO_PROJECT[column]
    prefix, _, rest = column.partition("_")
    parts = rest.split("_")
    return prefix.upper() + ":" + parts[0] + "".join(p.capitalize() for p in parts[1:])


@dataclass(frozen=True)
class RunRoles:
    """Names of the key, time and role prefixes of a run table."""

    key: str = "exp_id"
    time: str = "time_day"
    row_id: str = "row_id"
    static_prefix: str = "z_"
    control_prefix: str = "w_"
    state_prefix: str = "x_"

    def statics(self, columns) -> list[str]:
        return [c for c in columns if c.startswith(self.static_prefix)]

    def controls(self, columns) -> list[str]:
        return [c for c in columns if c.startswith(self.control_prefix)]

    def states(self, columns) -> list[str]:
        return [c for c in columns if c.startswith(self.state_prefix)]

    def channels(self, columns) -> list[str]:
        """Control then state columns, each in file order."""
        return self.controls(columns) + self.states(columns)

    def measurements(self, columns) -> list[str]:
        return self.statics(columns) + self.controls(columns) + self.states(columns)

    def check(self, columns) -> None:
        """Fail unless key, time and one column of each role are present."""
        missing = [c for c in (self.key, self.time) if c not in columns]
        for label, cols in (("static", self.statics(columns)),
                            ("control", self.controls(columns)),
                            ("state", self.states(columns))):
            if not cols:
                missing.append(f"<any {label} column>")
        if missing:
            raise ValueError(f"run table lacks required columns: {missing}")


DEFAULT_ROLES = RunRoles()
