SELECT DISTINCT season FROM match_results ORDER BY season
