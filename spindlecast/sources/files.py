"""File utilities for any Hadoop-compatible file system, using the session's Hadoop configuration."""

from collections.abc import Callable, Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(location: str, *names: str) -> str:
    return "/".join([str(location).rstrip("/"), *names])


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob `pattern`."""
    file_system, path = _resolve(spark, pattern)
    return len(file_system.globStatus(path) or ()) > 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def check_replaceable(spark: SparkSession, location: str) -> None:
    """Raise if `location` contains anything but Spark table output, to prevent data loss from a mistyped path."""
    for name in list_names(spark, location):
        if not name.startswith(("part-", "_", ".")) and "=" not in name:
            raise FileExistsError(
                f"{location} holds {name}, which is no part of a table, and is not overwritten"
            )


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the Spark part files directly in `folder`."""
    return [name for name in list_names(spark, folder) if name.startswith("part-")]


def move(spark: SparkSession, names: Iterable[str], source: str, target: str) -> None:
    """Move the named entries from the `source` directory to the `target` directory by renaming them."""
    for name in names:
        file_system, source_path = _resolve(spark, join(source, name))
        if not file_system.rename(source_path, _resolve(spark, join(target, name))[1]):
            raise OSError(f"could not move {name} from {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small marker file as text."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def write_text(
    spark: SparkSession, location: str, text: str, modified_ms: int | None = None
) -> None:
    write_bytes(spark, location, text.encode(), modified_ms)


def write_bytes(
    spark: SparkSession, location: str, content: bytes, modified_ms: int | None = None
) -> None:
    """Write a small file via a temp file and rename, so readers never see a partial write. It must not exist yet."""
    file_system, path = _resolve(spark, location)
    folder, _, name = location.rpartition("/")
    _, temp_path = _resolve(spark, join(folder, f".{name}.draft"))
    stream = file_system.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    if modified_ms is not None:
        file_system.setTimes(temp_path, modified_ms, -1)
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def make_session_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a new directory that is deleted on application exit. Return a callback that deletes it earlier."""
    file_system, path = _resolve(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)

    def remove() -> None:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    return remove
