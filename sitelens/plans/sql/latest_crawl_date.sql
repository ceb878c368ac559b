SELECT max(crawl_date) AS crawl_date FROM lighthouse
