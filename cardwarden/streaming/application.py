"""Run the detector and monitor together, coupled only through the verdict topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwarden.schemas import REJECTED_MESSAGE_SCHEMA
from cardwarden.sources.merging import MERGE_EVERY
from cardwarden.sources.tables import FolderTable, Sink
from cardwarden.sources.topics import StreamSource, FolderTopic, KafkaTopic
from cardwarden.streaming.detector import Detector
from cardwarden.streaming.job import LIVE_TRIGGER_INTERVAL
from cardwarden.streaming.monitor import Monitor


class Application:
    """The detector and monitor jobs, each with its own checkpoint and quarantine table under ``folder``.

    ``detector_options`` are passed to ``Detector``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: StreamSource,
        verdicts: FolderTopic | KafkaTopic,
        history: Sink,
        labels: DataFrame,
        folder: str,
        **detector_options,
    ) -> None:
        def create_quarantine(job_name: str) -> FolderTable:
            return FolderTable(
                spark,
                f"{folder}/{job_name}/quarantine",
                REJECTED_MESSAGE_SCHEMA,
                MERGE_EVERY,
            )

        self.detector = Detector(
            spark,
            source,
            verdicts,
            history,
            create_quarantine("detector"),
            f"{folder}/detector",
            **detector_options,
        )
        self.monitor = Monitor(
            spark, verdicts, labels, create_quarantine("monitor"), f"{folder}/monitor"
        )

    def start(
        self, trigger_interval: str = LIVE_TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start both streaming queries. The monitor subscribes first so that it does not miss any verdicts."""
        return [
            self.monitor.start(trigger_interval),
            self.detector.start(trigger_interval),
        ]

    def catch_up(self) -> None:
        """Process all available input, leaving the detector's last windows open."""
        self.detector.catch_up()
        self.monitor.catch_up()

    def finish(self) -> None:
        """Process all available input and close the remaining windows."""
        self.detector.finish()
        self.monitor.catch_up()
