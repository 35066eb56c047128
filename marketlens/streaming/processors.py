"""Stateful processors for ``transformWithStateInPandas``.

Two families:

* *Event-order* processors buffer a key's rows in list state and process
  them in ``(ts, seq)`` order once the watermark has passed them, so late
  rows within the allowed delay still land in the right place.  Deadlines
  (an episode's end, a payment limit) are event-time timers.
* *Arrival-order* processors act on each micro-batch's rows in ``seq``
  order right away (daily caps, consecutive failures).

State per key stays small: a buffer of not-yet-final rows and one value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

EVENT_FIELDS = [T.StructField("ts", T.LongType()), T.StructField("seq", T.LongType()),
                T.StructField("kind", T.StringType())]


class EventOrderProcessor(StatefulProcessor):
    """Buffer rows (``ts`` seconds, ``seq``, ``kind``) and drain them in event order.

    Subclasses implement :meth:`step` for one event and :meth:`settle` for
    deadlines reached by the watermark; both return output dicts.
    """

    state_schema: T.StructType
    output_columns: list[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", T.StructType(EVENT_FIELDS))
        self.state = handle.getValueState("state", self.state_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            part = pdf[["ts", "seq", "kind"]]
            self.buffer.appendList([tuple(r) for r in part.itertuples(index=False, name=None)])
            for ts in part["ts"].unique():
                self.handle.registerTimer(int(ts) * 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark_s = timerValues.getCurrentWatermarkInMs() // 1000
        rows = sorted(self.buffer.get(), key=lambda r: (r[0], r[1]))
        ready = [r for r in rows if r[0] <= watermark_s]
        rest = [r for r in rows if r[0] > watermark_s]
        state = self.state.get() if self.state.exists() else None
        out = []
        for ts, seq, kind in ready:
            state, emitted = self.step(key, state, ts, seq, kind)
            out.extend(emitted)
        state, emitted = self.settle(key, state, watermark_s)
        out.extend(emitted)
        if rest:
            self.buffer.put(rest)
        else:
            self.buffer.clear()
        if state is None:
            self.state.clear()
        else:
            self.state.update(state)
        if out:
            yield pd.DataFrame(out, columns=self.output_columns)

    def step(self, key, state, ts, seq, kind):
        raise NotImplementedError

    def settle(self, key, state, watermark_s):
        return state, []

    def close(self) -> None:
        pass


class OrderPayProcessor(EventOrderProcessor):
    """Creations waiting for a payment; a payment settles every waiting creation.

    Emits ``order_id, create_seq, create_ts, pay_seq, result``: paid when the
    payment is less than ``limit`` seconds after the creation; a creation
    times out once the watermark reaches its limit without a payment.
    """

    state_schema = T.StructType([T.StructField("waiting", T.ArrayType(T.ArrayType(T.LongType())))])
    output_columns = ["order_id", "create_seq", "create_ts", "pay_seq", "result"]

    def __init__(self, limit: int = 900, paid_label: str = "payed successfully", timeout_label: str = "timeout"):
        self.limit = limit
        self.paid_label = paid_label
        self.timeout_label = timeout_label

    def step(self, key, state, ts, seq, kind):
        waiting = list(state[0]) if state else []
        out = []
        if kind == "create":
            waiting.append([ts, seq])
            self.handle.registerTimer((ts + self.limit) * 1000)
        elif kind == "pay":
            for c_ts, c_seq in waiting:
                paid = ts - c_ts < self.limit
                out.append({"order_id": key[0], "create_seq": c_seq, "create_ts": c_ts, "pay_seq": seq,
                            "result": self.paid_label if paid else self.timeout_label})
            waiting = []
        return ((waiting,) if waiting else None), out

    def settle(self, key, state, watermark_s):
        if not state:
            return state, []
        out, keep = [], []
        for c_ts, c_seq in state[0]:
            if c_ts + self.limit <= watermark_s:
                out.append({"order_id": key[0], "create_seq": c_seq, "create_ts": c_ts, "pay_seq": None,
                            "result": self.timeout_label})
            else:
                keep.append([c_ts, c_seq])
        return ((keep,) if keep else None), out


class LoginBurstProcessor(EventOrderProcessor):
    """Failure episodes: open at a failure, absorb failures up to ``t0 + within``.

    Any other event inside the episode cancels it; the first event beyond it,
    or the watermark passing its end, closes it, alerting when it holds more
    than ``more_than`` failures.
    """

    state_schema = T.StructType([T.StructField("t0", T.LongType()), T.StructField("last", T.LongType()),
                                 T.StructField("n", T.LongType())])
    output_columns = ["user_id", "first_time", "last_time", "fail_count", "msg"]

    def __init__(self, within: int = 2, more_than: int = 2, template: str = "login fail in %ds for %d times."):
        self.within = within
        self.more_than = more_than
        self.template = template

    def _alert(self, key, state):
        t0, last, n = state
        if n > self.more_than:
            return [{"user_id": key[0], "first_time": t0, "last_time": last, "fail_count": n,
                     "msg": self.template % (self.within, n)}]
        return []

    def step(self, key, state, ts, seq, kind):
        if kind == "fail":
            if state is None:
                self.handle.registerTimer((ts + self.within) * 1000)
                return (ts, ts, 1), []
            t0, last, n = state
            if ts <= t0 + self.within:
                return (t0, ts, n + 1), []
            self.handle.registerTimer((ts + self.within) * 1000)
            return (ts, ts, 1), self._alert(key, state)
        if state is None:
            return None, []
        t0, _, _ = state
        if ts <= t0 + self.within:
            return None, []
        return None, self._alert(key, state)

    def settle(self, key, state, watermark_s):
        if state is not None and state[0] + self.within <= watermark_s:
            return None, self._alert(key, state)
        return state, []


class AdjacentMatchProcessor(EventOrderProcessor):
    """Pairs of events directly behind each other, less than ``within`` seconds apart.

    ``kind`` says which places of a pair an event can take: ``first``, ``second``, ``both`` or ``none``.
    The last event stays in state, so a pair is also found across batches; any event in between breaks it.
    """

    state_schema = T.StructType(EVENT_FIELDS)

    def __init__(self, key: str, within: int):
        self.within = within
        self.output_columns = [key, "first_seq", "second_seq", "first_time", "last_time"]

    def step(self, key, state, ts, seq, kind):
        out = []
        if state is not None and state[2] in ("first", "both") and kind in ("second", "both") and ts - state[0] < self.within:
            out.append(dict(zip(self.output_columns, (key[0], state[1], seq, state[0], ts))))
        return (ts, seq, kind), out


class WindowRunProcessor(StatefulProcessor):
    """Counts of closed sliding windows from counts of panes, as runs of windows with the same count.

    A pane (``pane``, its start, and ``cnt``) adds its count where the first window that holds it ends,
    and takes it away behind the last one, so an event costs two changes and not ``size / slide`` copies.  State holds
    the changes not yet reached by the watermark, at most two for each pane of ``size`` and the delay,
    and the count up to there.  Emits the key and ``first_end, last_end, cnt``.  All times are milliseconds.

    With ``closed_panes`` each pane comes once, when the watermark has passed it.  Otherwise its count comes in
    parts, at any time, and a late part counts in those of its windows that the watermark has not passed.
    """

    def __init__(self, keys: list[str], size: int, slide: int, closed_panes: bool = True):
        if size % slide:
            raise ValueError("the slide must divide the size")
        self.size, self.slide, self.closed_panes = size, slide, closed_panes
        self.output_columns = [*keys, "first_end", "last_end", "cnt"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        longs = T.ArrayType(T.LongType())
        self.state = handle.getValueState("runs", T.StructType([
            T.StructField("since", T.LongType()), T.StructField("level", T.LongType()),
            T.StructField("ends", longs), T.StructField("changes", longs)]))

    def load(self) -> tuple[int, int, dict[int, int]]:
        since, level, ends, changes = self.state.get() if self.state.exists() else (0, 0, [], [])
        return since, level, dict(zip(ends, changes))

    def save(self, since: int, level: int, changes: dict[int, int]) -> None:
        """Keep what is open, and wait for the next window end at which there is something to count."""
        ends = sorted(end for end, change in changes.items() if change)
        if ends or level:
            self.state.update((since, level, ends, [changes[end] for end in ends]))
            self.handle.registerTimer(since if level else ends[0])
        else:
            self.state.clear()

    def open_end(self, timerValues) -> int:
        """The end of the first window that the watermark has not passed."""
        return timerValues.getCurrentWatermarkInMs() // self.slide * self.slide + self.slide

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        since, level, changes = self.load()
        for pdf in rows:
            for pane, cnt in zip(pdf["pane"].tolist(), pdf["cnt"].tolist()):
                first, behind = pane + self.slide, pane + self.slide + self.size
                if not self.closed_panes:
                    first = max(first, self.open_end(timerValues))
                if first < behind:
                    changes[first] = changes.get(first, 0) + cnt
                    changes[behind] = changes.get(behind, 0) - cnt
        self.save(since, level, changes)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        since, level, changes = self.load()
        open_end = self.open_end(timerValues)
        reached = sorted(end for end in changes if end < open_end)
        out = []
        for end in [*reached, open_end]:
            if level and end > since:
                out.append((*key, since, end - self.slide, level))
            since, level = end, level + changes.pop(end, 0) if end < open_end else level
        self.save(since, level, changes)
        if out:
            yield pd.DataFrame(out, columns=self.output_columns)

    def close(self) -> None:
        pass


class ConsecutiveFailProcessor(StatefulProcessor):
    """Alert when a failure follows the previous arrival's failure within ``within`` seconds.

    Rows are taken in ``seq`` order; the kept failure is replaced by every
    failure and cleared by any other event.
    """

    def __init__(self, within: int = 2, template: str = "login fail 2 times in %ds"):
        self.within = within
        self.template = template

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("kept", T.StructType([T.StructField("ts", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        kept = self.kept.get()[0] if self.kept.exists() else None
        out = []
        for ts, seq, kind in batch[["ts", "seq", "kind"]].itertuples(index=False, name=None):
            if kind == "fail":
                if kept is not None and ts < kept + self.within:
                    out.append({"user_id": key[0], "seq": seq, "first_time": kept, "last_time": ts,
                                "msg": self.template % self.within})
                kept = int(ts)
            else:
                kept = None
        if kept is None:
            self.kept.clear()
        else:
            self.kept.update((kept,))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "seq", "first_time", "last_time", "msg"])

    def close(self) -> None:
        pass


class DailyCapProcessor(StatefulProcessor):
    """Count a user's clicks on one ad in one business day, in arrival order.

    Clicks ``1..max_count`` pass (``kind = 'passed'``), click ``max_count + 1``
    raises the warning (``kind = 'warning'``), later clicks are dropped.  The
    counter is one number per key and is cleared by an event-time timer once
    the watermark passes the end of the business day, if the stream has one (``expires``).
    """

    output_columns = ["kind", "seq", "user_id", "ad_id", "province", "city", "ts", "business_day", "click_no"]

    def __init__(self, max_count: int = 100, day_offset_seconds: int = 8 * 3600, expires: bool = True):
        self.max_count = max_count
        self.expires = expires
        self.day_offset = day_offset_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("seq")
        n = self.count.get()[0] if self.count.exists() else 0
        if n == 0 and self.expires:
            day = batch["business_day"].iloc[0]
            day_end = (pd.Timestamp(day).value // 10**9 + 86400 - self.day_offset) * 1000
            self.handle.registerTimer(int(day_end))
        out = []
        for row in batch.itertuples(index=False):
            n += 1
            if n <= self.max_count:
                out.append(("passed", row.seq, row.user_id, row.ad_id, row.province, row.city, row.ts,
                            row.business_day, n))
            elif n == self.max_count + 1:
                out.append(("warning", row.seq, row.user_id, row.ad_id, row.province, row.city, row.ts,
                            row.business_day, n))
        self.count.update((n,))
        if out:
            yield pd.DataFrame(out, columns=self.output_columns)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.count.clear()
        return iter([])

    def close(self) -> None:
        pass
