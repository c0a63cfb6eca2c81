"""The integer mean as a JVM aggregate that SQL can call by name.

A SQL function body may not contain an aggregate, and Python aggregates registered for SQL
(pandas UDFs) get each group whole in one task. The JVM class in ``quarry/jvm`` keeps a
mergeable (total, count) buffer instead, so ``SELECT myavg(age)`` aggregates map-side and
merges after the shuffle, exactly like ``sum`` and ``count``.

The class is compiled once per driver process with the JDK's ``javac`` against the Spark
jars of this installation, packed into a jar, added to the session with ``ADD JAR`` (which
ships it to the executors) and registered with ``registerJavaUDAF``. The build folder only
holds the jar on the driver; executors receive it from Spark.
"""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import tempfile
import zipfile

from pyspark.sql import SparkSession

JAVA_SOURCE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "jvm", "IntMean.java")
JAVA_CLASS = "quarry.jvm.IntMean"

_built: dict[str, str] = {}


def spark_jars_dir() -> str:
    home = os.environ.get("SPARK_HOME")
    if home and os.path.isdir(os.path.join(home, "jars")):
        return os.path.join(home, "jars")
    import pyspark

    return os.path.join(os.path.dirname(pyspark.__file__), "jars")


def build_int_mean_jar(folder: str | None = None) -> str:
    """Compile the aggregate and pack it as a jar; returns the jar's path (cached per process)."""
    key = f"{JAVA_SOURCE}:{os.path.getmtime(JAVA_SOURCE)}"
    if key in _built and os.path.exists(_built[key]):
        return _built[key]
    javac = shutil.which("javac")
    if javac is None:
        raise RuntimeError("javac is not available to compile the integer-mean aggregate")
    out = folder or tempfile.mkdtemp(prefix="quarry-jvm-")
    classes = os.path.join(out, "classes")
    os.makedirs(classes, exist_ok=True)
    subprocess.run([javac, "-nowarn", "-cp", os.path.join(spark_jars_dir(), "*"), "-d", classes, JAVA_SOURCE],
                   check=True, capture_output=True)
    jar = os.path.join(out, "quarry-int-mean.jar")
    with zipfile.ZipFile(jar, "w") as zf:
        for path in glob.glob(os.path.join(classes, "**", "*.class"), recursive=True):
            zf.write(path, os.path.relpath(path, classes))
    _built[key] = jar
    return jar


def register_jvm_int_mean(spark: SparkSession, name: str = "myavg", jar: str | None = None) -> None:
    """Register the JVM integer mean under the SQL ``name`` in this session."""
    path = jar or build_int_mean_jar()
    spark.sql(f"ADD JAR '{path}'")
    spark.udf.registerJavaUDAF(name, JAVA_CLASS)
