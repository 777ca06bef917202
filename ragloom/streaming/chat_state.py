"""Per-session chat state for answering turns as they arrive.

State per session: the parts of the context so far, the next turn to answer, whether ``bye``
closed the session, and turns held because an earlier turn has not arrived yet.
Turns are answered in turn order as soon as they are contiguous; copies of
answered turns are ignored. A row without a turn number says that the session's input
has ended: its held turns are then answered in order with the gaps skipped. A pause,
however long, is not an end. State is kept for as long as a later row could need it:
of a closed session only the flag and the turn number stay.

Each held turn and each part of the context is a state entry of its own, so a batch writes
what it brings and never what a session has gathered before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ragloom.functions.prompts import PROMPT_HEAD, PROMPT_MIDDLE, PROMPT_TAIL, TURN_AI, TURN_USER
from ragloom.operators.chat import STOP_WORD
from ragloom.operators.models import Generator, checked_answers


def output_schema(with_hits: bool) -> str:
    hits = "hits INT, " if with_hits else ""
    return f"session_id BIGINT, turn INT, question STRING, {hits}prompt STRING, answer STRING"


def _rank(entry: tuple) -> tuple:
    """Of a turn's copies the lowest counts: earliest sent, then smallest question (null last)."""
    sent, question, *_ = entry
    return sent, question is None, question or ""


class SessionAnswers(StatefulProcessor):
    """The processor for ``transformWithStateInPandas`` over ``groupBy("session_id")``."""

    def __init__(self, generator: Generator, with_hits: bool, stop: str = STOP_WORD):
        self.generator, self.with_hits, self.stop = generator, with_hits, stop

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.progress = handle.getValueState("progress", "next_turn INT, closed BOOLEAN, n_held INT")
        self.context = handle.getListState("context", "part STRING")
        self.held = handle.getMapState("held", "turn INT", "sent BIGINT, question STRING, retrieved STRING, hits INT")

    def close(self) -> None:
        """Nothing is kept open."""

    def _arrived(self, pdfs: Iterator[pd.DataFrame], next_turn: int) -> tuple[dict[int, tuple], bool]:
        """The best copy of each turn of this batch that is still to be answered, and whether the session's input ended."""
        turns: dict[int, tuple] = {}
        ended = False
        for pdf in pdfs:
            for row in pdf.itertuples(index=False):
                if pd.isna(row.turn):
                    ended = True
                    continue
                if int(row.turn) < next_turn:
                    continue
                question = None if pd.isna(row.question) else str(row.question)
                retrieved = str(row.retrieved) if self.with_hits and not pd.isna(row.retrieved) else ""
                hits = int(row.hits) if self.with_hits and not pd.isna(row.hits) else 0
                entry = (int(pd.Timestamp(row.sent_at).value // 1000), question, retrieved, hits)
                turns[int(row.turn)] = min(entry, turns.get(int(row.turn), entry), key=_rank)
        return turns, ended

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        next_turn, closed, n_held = self.progress.get() if self.progress.exists() else (0, False, 0)
        arrived, ended = self._arrived(rows, next_turn)
        if closed:
            return
        waiting = {turn for (turn,) in self.held.keys()} if n_held else set()
        for turn in waiting & arrived.keys():
            arrived[turn] = min(self.held.getValue((turn,)), arrived[turn], key=_rank)

        context, parts, out = None, [], []
        todo = sorted(waiting | arrived.keys())
        while todo and not closed and (ended or todo[0] == next_turn):
            turn = todo.pop(0)
            _, question, retrieved, hits = arrived.pop(turn) if turn in arrived else self.held.getValue((turn,))
            if turn in waiting:
                self.held.removeKey((turn,))
                waiting.remove(turn)
            next_turn = turn + 1
            if question is not None and question.lower() == self.stop:
                closed = True
                break
            if context is None:
                context = "".join(part for (part,) in self.context.get()) if self.context.exists() else ""
            question = question or ""
            prompt = PROMPT_HEAD + context + retrieved + PROMPT_MIDDLE + question + PROMPT_TAIL
            answer = checked_answers(self.generator, [prompt])[0]
            parts.append((retrieved + TURN_USER + question + TURN_AI + answer,))
            context += parts[-1][0]
            out.append((int(key[0]), turn, question, *([hits] if self.with_hits else []), prompt, answer))

        if closed:
            self.context.clear()
            self.held.clear()
            self.progress.update((next_turn, True, 0))
        else:
            if parts:
                self.context.appendList(parts)
            for turn, entry in arrived.items():
                self.held.updateValue((turn,), entry)
            self.progress.update((next_turn, False, len(waiting | arrived.keys())))
        if out:
            columns = ["session_id", "turn", "question", *(["hits"] if self.with_hits else []), "prompt", "answer"]
            yield pd.DataFrame(out, columns=columns)
