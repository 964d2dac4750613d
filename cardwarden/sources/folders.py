"""Folders on any file system that Spark can access."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Hadoop file system operations on a folder that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published: set[str] = set()
        self._is_temporary = False

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._location).toUri().toString()

    def subfolder(self, name: str) -> "Folder":
        """Return the subfolder ``name``, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete the folder immediately if this instance created it with ``create_temporary``."""
        if self._is_temporary:
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)
            self._is_temporary = False

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        """Return whether the folder contains the entry ``name``."""
        return self._files.exists(self._entry(name))

    def names(self, glob: str | None = None) -> list[str]:
        """List the sorted names of non-hidden entries, optionally filtered by ``glob``. Empty if the folder is missing."""
        if glob:
            entries = self._files.globStatus(self._entry(glob)) or []
        else:
            entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> None:
        """Atomically write ``df`` as the Parquet folder ``name``."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{staging_name}", partitionBy=partition_by)
        self._reveal(staging_name, name)

    def supersede(self, name: str, df: DataFrame) -> None:
        """Replace the entry ``name`` with ``df``, which may be empty or derived from it. See ``retire`` for the old data."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{staging_name}")
        self.retire(name)
        self._reveal(staging_name, name)

    def retire(self, name: str) -> None:
        """Remove an entry from the table. An entry written by an earlier run is archived under a hidden name."""
        self.withdraw(name)
        if self.has(name):
            archive_name = f"_superseded-{name.replace('=', '-')}-{uuid.uuid4().hex}"
            self._files.rename(self._entry(name), self._entry(archive_name))

    def size_of(self, name: str) -> int:
        """Return the size of an entry in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        file = self._files.create(self._entry(staging_name))
        try:
            file.write(text.encode())
        finally:
            file.close()
        self._reveal(staging_name, name)

    def withdraw(self, name: str) -> None:
        """Delete an entry only if this instance published it."""
        if name in self._published:
            self._files.delete(self._entry(name), True)
            self._published.remove(name)

    def _reveal(self, staging_name: str, name: str) -> None:
        if self.has(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise OSError(
                f"cannot publish {self.path}/{name}; is a second job writing there?"
            )
        self._published.add(name)

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")
