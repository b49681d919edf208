"""Decode JPEG and PNG bytes on executors.

The JVM has decoders for both formats, but Spark only exposes them as a file data source. A small
adapter, ``ImageDecoder.java``, wraps them in a UDF. Spark's bundled Janino compiler builds it on
first use, and Spark distributes the class to the executors, so nothing has to be installed.
"""

import io
import uuid
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Magic bytes that identify each file format.
_SIGNATURES = {"jpeg": b"\xff\xd8\xff", "png": b"\x89PNG\r\n\x1a\n"}
_CLASS = "playlens.ImageDecoder"
_FUNCTION = "playlens_decode_image"
_BITMAP_SCHEMA = "height int, width int, channels int, pixels binary"

_registered_sessions: WeakSet[SparkSession] = WeakSet()
_registration_lock = Lock()


def _register_decoder_udf(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("ImageDecoder.java").read_text()
    )
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        archive.writestr(
            f"{_CLASS.replace('.', '/')}.class", compiler.getBytecodes()[_CLASS]
        )
    jvm_session = spark._jsparkSession
    jvm_session.addArtifact(jar.getvalue(), f"{_FUNCTION}-{uuid.uuid4().hex}.jar")
    adapter = compiler.getClassLoader().loadClass(_CLASS).newInstance()
    return_type = jvm_session.parseDataType(StructType.fromDDL(_BITMAP_SCHEMA).json())
    jvm_session.udf().register(_FUNCTION, adapter, return_type)


def decoded(spark: SparkSession, content: Column) -> Column:
    """Decode file content to ``(height, width, channels, pixels)`` with grey, BGR or BGRA bytes.

    Returns null unless it is a JPEG or PNG with complete pixel data. The end marker is optional.
    """
    with _registration_lock:
        if spark not in _registered_sessions:
            _register_decoder_udf(spark)
            _registered_sessions.add(spark)
    formats = [
        F.when(F.startswith(content, F.lit(s)), name) for name, s in _SIGNATURES.items()
    ]
    return F.call_udf(_FUNCTION, content, F.coalesce(*formats))
