"""Entity resolution: match non-identical records that refer to the same employer, vacancy or job."""
