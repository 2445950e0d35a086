"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_session(app_name: str = "statlake", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for these jobs (AQE on, UTC, Arrow transfer)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Everything a job writes for its own use (checkpoints, staging folders,
    intermediate tables) goes below it, so that it survives the loss of an
    executor and is visible to every node.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs accept the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def _workers_import_package(spark: SparkSession) -> bool:
    probe = spark.sparkContext.parallelize([0], 1).map(
        lambda _: __import__("importlib.util").util.find_spec("statlake") is not None)
    try:
        return all(probe.collect())
    except Exception:
        return False


def ensure_python_tasks(spark: SparkSession) -> None:
    """Make sure Python tasks on the executors can import this package.

    Executor-side functions (page parsing, object writes, replays) are sent by
    reference to their module.  Once per application, a one-task job checks
    whether the workers can import ``statlake``; if not, the package's source
    is zipped into a fresh folder below ``spark.checkpoint.dir`` and shipped
    with ``addPyFile``, as ``--py-files`` would.
    """
    try:
        context = spark.sparkContext
        application = context.applicationId
    except Exception:
        return
    if application in _SHIPPED:
        return
    if not _workers_import_package(spark):
        import io
        import os
        import zipfile

        import statlake
        from statlake.sinks.tables import filesystem_of

        package_dir = os.path.dirname(os.path.abspath(statlake.__file__))
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
        target = f"{fresh_dir(spark, 'python-package')}/statlake.zip"
        filesystem, path = filesystem_of(target)
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        with filesystem.open_output_stream(path) as out:
            out.write(buffer.getvalue())
        context.addPyFile(target)
    _SHIPPED.add(application)
