"""Tests of duewatch. They need TEST_DATA_DIR: the folder with sf0.001, sf0.01 and sf0.1."""
