"""Batch inference against a language model, with retries and per-row failure capture.

The model is any function `list[str] -> list[str]` (prompts to reply texts) supplied by
the caller.  It runs inside `mapInPandas`, so Spark partitions the requests over the
cluster and `repartition(n)` bounds the number of concurrent calls.  Each attempt is
recorded as a reply-log row with the same shape as a logged model reply, so the
JVM-side parsing and outcome rules apply unchanged.  Failures are caught per row and
per batch: one bad reply or call never fails a task.

Model calls have side effects and may be repeated if Spark recomputes a partition, so
callers write the reply log to storage before anything reads it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import settings
from ..functions.text import WHITESPACE

REPLY_LOG_SCHEMA = "ticket_id bigint, attempt int, reply string, call_error string"

ModelFn = Callable[[list], list]


def _unwrap(text: str) -> str:
    """Python twin of the JVM unwrapping, used only to decide on a retry in the worker."""
    text = text.strip(WHITESPACE)
    if text.startswith("```"):
        text = text.split("\n", 1)[1] if "\n" in text else ""
    head, sep, last = text.rpartition("\n")
    if last.strip(WHITESPACE) == "```":
        text = head if sep else ""
    return text.strip(WHITESPACE).replace("\\'", "'")


def _strict_object(text: str):
    def reject(constant):
        raise ValueError(constant)
    try:
        value = json.loads(_unwrap(text), parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def analysis_reply_is_valid(text: str | None) -> bool:
    """Worker-side check of an issue-extraction reply (same structure rule as the JVM)."""
    doc = _strict_object(text) if text is not None else None
    if doc is None or not isinstance(doc.get("summary"), str) or "technical_issues" not in doc:
        return False
    issues, tags = doc["technical_issues"], doc.get("raw_discovery_tags")
    if issues is not None and not (isinstance(issues, list) and all(isinstance(i, dict) for i in issues)):
        return False
    return tags is None or (isinstance(tags, list) and all(isinstance(t, str) for t in tags))


def tagging_reply_is_valid(text: str | None) -> bool:
    doc = _strict_object(text) if text is not None else None
    return doc is not None and ("tag_names" not in doc or isinstance(doc["tag_names"], str))


def call_model(requests: DataFrame, model_fn: ModelFn, is_valid: Callable[[str | None], bool],
               max_attempts: int = settings.MAX_ATTEMPTS, concurrency: int | None = None) -> DataFrame:
    """Ask the model for every (ticket_id, prompt) row, retrying invalid or failed replies.

    Returns one reply-log row per attempt: (ticket_id, attempt, reply, call_error).
    `concurrency`, when given, is the number of partitions and so of parallel callers.
    """

    def ask(prompts: list[str]) -> list:
        """A reply or an error for each prompt; a failing call is halved until the bad prompt stands alone."""
        try:
            replies = list(model_fn(prompts))
            if len(replies) != len(prompts):
                raise ValueError("model returned a different number of replies")
            return replies
        except Exception as error:
            half = len(prompts) // 2
            return ask(prompts[:half]) + ask(prompts[half:]) if half else [error]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, prompts = batch["ticket_id"].tolist(), batch["prompt"].tolist()
            pending, rows = list(range(len(ids))), []
            for attempt in range(1, max_attempts + 1):
                if not pending:
                    break
                replies = ask([prompts[i] for i in pending])
                retry = []
                for i, reply in zip(pending, replies):
                    if isinstance(reply, BaseException) or reply is None:
                        rows.append((ids[i], attempt, None, repr(reply) if reply is not None else "no reply"))
                        retry.append(i)
                        continue
                    rows.append((ids[i], attempt, str(reply), None))
                    if not is_valid(str(reply)):
                        retry.append(i)
                pending = retry
            yield pd.DataFrame(rows, columns=["ticket_id", "attempt", "reply", "call_error"]).astype(
                {"ticket_id": "int64", "attempt": "int32"})

    source = requests.select("ticket_id", "prompt")
    if concurrency:
        source = source.repartition(concurrency)
    return source.mapInPandas(run, REPLY_LOG_SCHEMA)


def as_reply_log(log: DataFrame, run_token: str | None = None) -> DataFrame:
    """Adds reply_id and replied_at so a fresh reply log reads like a logged one.

    reply_id hashes the ticket, the attempt and a token of this run, so replies of
    different runs (a failed ticket is asked again in a later run) never share an id.
    """
    import uuid

    token = run_token or uuid.uuid4().hex
    return log.select(
        F.xxhash64("ticket_id", "attempt", F.lit(token)).alias("reply_id"), "ticket_id", "attempt",
        F.current_timestamp().alias("replied_at"), "reply", "call_error",
    )


# The issue-extraction request.  The transcript goes between the head and the tail.
ANALYSIS_PROMPT_HEAD = """You review support tickets of merchants on a payments platform.
Read the conversation below and report the technical problems the merchant still has.

Leave out: problems the conversation shows as resolved; questions that are not technical;
mistakes made by the merchant's own customer when support explained how to get a refund;
and, unless a fault in the platform caused them, pending verification, suspended orders,
documents the customer has not sent, and bank withdrawals that are merely late.

Give each problem the category of the part of the platform where it must be fixed:
Platform Functionality, Payments & Funds, KYC & Verification, API & Integrations, or Other
when it belongs to none of these.

Conversation:
"""

ANALYSIS_PROMPT_TAIL = """

Reply with one JSON object and nothing else:
{"summary": "one or two sentences in English",
 "raw_discovery_tags": ["error codes, error messages, components and failure modes; no dates,
   names, contact details, order or transaction ids, amounts or filler"],
 "technical_issues": [{"category": "...", "user_intent_failed": "...", "error_code": "...",
   "system_message": "...", "affected_component": "...", "description": "...",
   "resolution": "...", "root_cause_hypothesis": "..."}]}
Use an empty string for anything the conversation does not say, and [] when there is no
unresolved technical problem."""


def analysis_prompts(pending: DataFrame, head: str = ANALYSIS_PROMPT_HEAD,
                     tail: str = ANALYSIS_PROMPT_TAIL) -> DataFrame:
    """The request for each pending ticket: head, transcript verbatim, tail."""
    return pending.select("ticket_id", F.concat(F.lit(head), F.col("cleaned_conversation"), F.lit(tail)).alias("prompt"))
