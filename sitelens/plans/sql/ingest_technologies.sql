SELECT crawl_date, client, url, category, app, info FROM technologies
