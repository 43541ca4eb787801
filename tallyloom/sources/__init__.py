"""Readers and writers: Parquet tables, monthly files, CSV exports, directory trees and reports."""
