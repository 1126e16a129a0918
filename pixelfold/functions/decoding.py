"""Decode a binary column with the JVM's image readers.

Spark's ``image`` source uses the same readers, but only on files, and it accepts truncated JPEGs.
``ImageDecoder.java`` exposes the readers as two SQL functions instead, so compacted and
streamed images are decoded inside generated code, with nothing to install on the executors.
"""

from __future__ import annotations

import threading
from importlib import resources
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_udf

from pixelfold.functions.pixels import RGB_IMAGE_TYPE
from pixelfold.runtime.jvm import CompiledJava
from pixelfold.runtime.shipping import write_archive

# SQL name, implementing class and return type of each UDF.
_FUNCTIONS = (
    ("pixelfold_decode", "pixelfold.ImageDecoder$Pixels", RGB_IMAGE_TYPE),
    ("pixelfold_fault", "pixelfold.ImageDecoder$Fault", "string"),
)

# Cache of the compiled decoder and its JAR URI, per SparkContext.
_compiled: WeakKeyDictionary[SparkContext, tuple[CompiledJava, str]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()


def decode_image(spark: SparkSession, content: Column | str) -> Column:
    """Decode ``content`` to an RGB image, or null if it is not a complete JPEG, PNG or BMP."""
    register_decoder(spark)
    return call_udf("pixelfold_decode", content)


def get_decode_error(spark: SparkSession, content: Column | str) -> Column:
    """Return the reason :func:`decode_image` cannot decode ``content``, or null if it is valid."""
    register_decoder(spark)
    return call_udf("pixelfold_fault", content)


def register_decoder(spark: SparkSession) -> None:
    """Register the SQL functions ``pixelfold_decode`` and ``pixelfold_fault`` in a session."""
    with _lock:
        if spark.catalog.functionExists("pixelfold_fault"):
            return
        if spark.sparkContext not in _compiled:
            _compiled[spark.sparkContext] = _compile(spark)
        decoder, jar_uri = _compiled[spark.sparkContext]
        spark.sql(f'ADD JAR "{jar_uri}"')
        for name, java_class, return_type in _FUNCTIONS:
            decoder.register_udf(spark, name, java_class, return_type)


def _compile(spark: SparkSession) -> tuple[CompiledJava, str]:
    source = (
        resources.files(__package__).joinpath("ImageDecoder.java").read_text("utf-8")
    )
    decoder = CompiledJava(spark, source)
    return decoder, write_archive(spark, decoder.class_files(), ".jar")
