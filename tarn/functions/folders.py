"""Directory listing as a column expression, so that it runs on the executors.

Spark's readers skip hidden and empty files, and Python filesystem libraries support neither
Hadoop's URI schemes nor its credentials. The expression therefore calls Hadoop in the executor
JVM, using Catalyst's internal method invocation expressions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, when

from tarn.filesystem import Location

_ENTRIES_SCHEMA = "array<struct<name: string, is_folder: boolean, size: bigint, modified_millis: bigint>>"


def list_folder_entries(
    spark: SparkSession, root: Location, directory: Column
) -> Column:
    """List the direct children of `directory` under `root`, or return null if it does not exist."""
    jvm = spark._jvm
    sql = jvm.org.apache.spark.sql
    catalyst = sql.catalyst
    expr_utils = sql.classic.ExpressionUtils
    types = sql.types.DataTypes
    objects = catalyst.expressions.objects
    to_seq = jvm.PythonUtils.toSeq
    scala_none = jvm.scala.Option.empty()

    def get_object_type(class_name: str):
        return sql.types.ObjectType(getattr(jvm, class_name)._java_lang_class)

    def invoke(target, method: str, result_type, *args):
        flags = True, True, True  # propagateNull, returnNullable, isDeterministic
        return objects.Invoke(
            target, method, result_type, to_seq(args), to_seq([]), *flags
        )

    string_type = get_object_type("java.lang.String")
    conf_type = get_object_type("org.apache.hadoop.conf.Configuration")
    path_type, status_type, fs_type, checksum_fs_type = (
        get_object_type(f"org.apache.hadoop.fs.{name}")
        for name in ("Path", "FileStatus", "FileSystem", "ChecksumFileSystem")
    )

    uri = expr_utils.expression(concat(lit(f"{root.uri}/"), directory)._jc)
    uri = invoke(uri, "toString", string_type)
    path = objects.NewInstance(
        path_type.cls(), to_seq([uri]), to_seq([]), True, path_type, scala_none
    )
    serializable_conf = jvm.org.apache.spark.util.SerializableConfiguration(
        spark._jsc.hadoopConfiguration()
    )
    hadoop_conf = invoke(
        catalyst.expressions.Literal.fromObject(serializable_conf), "value", conf_type
    )
    if root.hides_checksums():
        filesystem = invoke(path, "getFileSystem", checksum_fs_type, hadoop_conf)
        filesystem = invoke(filesystem, "getRawFileSystem", fs_type)
    else:
        filesystem = invoke(path, "getFileSystem", fs_type, hadoop_conf)

    exists = invoke(filesystem, "exists", types.BooleanType, path)
    array_type = sql.types.ObjectType(status_type.cls().arrayType())
    statuses = invoke(filesystem, "listStatus", array_type, path)
    status = objects.LambdaVariable("status", status_type, False, 1)
    name = invoke(invoke(status, "getPath", path_type), "getName", string_type)
    fields = [
        catalyst.SerializerBuildHelper.createSerializerForString(name),
        invoke(status, "isDirectory", types.BooleanType),
        invoke(status, "getLen", types.LongType),
        invoke(status, "getModificationTime", types.LongType),
    ]
    entry = catalyst.expressions.CreateStruct.apply(to_seq(fields))
    entries = objects.MapObjects(status, entry, statuses, scala_none)
    return when(
        Column(expr_utils.column(exists)),
        Column(expr_utils.column(entries)).cast(_ENTRIES_SCHEMA),
    )
