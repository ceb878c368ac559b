SELECT *,
  CASE WHEN bytesTotal IS NOT NULL AND bytesHtml IS NOT NULL AND bytesCSS IS NOT NULL AND bytesJS IS NOT NULL
        AND bytesImg IS NOT NULL AND bytesFont IS NOT NULL AND bytesFlash IS NOT NULL AND bytesJson IS NOT NULL
        AND bytesOther IS NOT NULL
       THEN bytesTotal = bytesHtml + bytesCSS + bytesJS + bytesImg + bytesFont + bytesFlash + bytesJson + bytesOther
  END AS weight_ok
FROM summary_pages
