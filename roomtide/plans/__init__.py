"""Jobs that plan which pages the collector should fetch next."""
