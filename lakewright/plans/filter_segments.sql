-- Hits in the global net segment, each hit once.
SELECT DISTINCT * FROM web_hits WHERE list_contains(segments, 'seg_global_net')
