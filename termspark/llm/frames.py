"""Groups in sorted batches of pandas rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Join sorted batches so that none splits a group; yields rows and where each group begins (one more at the end)."""
    held: list[pd.DataFrame] = []

    def ready(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
        values = frame[keys].to_numpy()
        change = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        return frame, np.concatenate([[0], change, [len(frame)]])

    for frame in frames:
        if frame.empty:
            continue
        last = frame[keys].iloc[-1]
        if held and (held[-1][keys].iloc[-1] == last).all():
            held.append(frame)
            continue
        same = (frame[keys] == last).all(axis=1).to_numpy()
        cut = int(np.argmax(same))
        if held or cut:
            yield ready(pd.concat([*held, frame.iloc[:cut]], ignore_index=True))
        held = [frame.iloc[cut:]]
    if held:
        yield ready(pd.concat(held, ignore_index=True))
