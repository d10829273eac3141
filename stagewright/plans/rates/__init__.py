"""Jobs that curate and validate the rates charged to each outlet."""
