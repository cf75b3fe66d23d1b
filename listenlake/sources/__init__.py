"""Readers and writers: the lake, the topic, object listings, storage settings and the catalog."""
