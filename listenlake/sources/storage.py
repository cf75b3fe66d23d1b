"""Settings for S3-compatible object storage through Hadoop's ``s3a`` connector."""

from __future__ import annotations


def s3a_options(endpoint: str, access_key: str, secret_key: str, ssl: bool = False,
                path_style: bool = True) -> dict[str, str]:
    """Session settings for an S3-compatible endpoint with static keys.

    Pass them to ``SparkSession.builder.config`` and use ``s3a://bucket/...``
    paths.  Keys are arguments: nothing here ships a default credential.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }
