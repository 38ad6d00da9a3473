"""DataFrame operators: staging, extraction, matching, marts, reports, merge, quality."""
