"""Faults to rehearse with, before trusting a deployment's storage and receiver."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from waybill.streaming.delivery import Receiver
from waybill.streaming.job import ClockedJob


class RehearsedCrash(RuntimeError):
    """Raised on purpose by :func:`crash_before_commit`."""


def crash_before_commit(job: ClockedJob, stream: DataFrame) -> None:
    """Let ``job`` write its next step, then fail it before Spark records that the step is done."""

    def crash(step_number: int) -> None:
        raise RehearsedCrash(f"after the output of step {step_number}")

    job.after_step.append(crash)
    try:
        job.catch_up(stream)
    except StreamingQueryException as failure:
        if RehearsedCrash.__name__ not in str(failure):
            raise
    else:
        raise RuntimeError("no step ran, so no crash was rehearsed")
    finally:
        job.after_step.remove(crash)


class FlakyReceiver:
    """Fails the first attempt for a quarter of all deliveries: half before ``receiver`` has them, half after."""

    def __init__(self, receiver: Receiver) -> None:
        self._receiver = receiver

    def __call__(self, delivery: dict) -> None:
        lot = delivery["delivery_id"][-1] if delivery["attempt"] == 1 else None
        if lot in ("0", "1"):
            raise ConnectionError("the request was lost")
        self._receiver(delivery)
        if lot in ("2", "3"):
            raise TimeoutError("the reply was lost")
